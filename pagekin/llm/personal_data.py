"""Regex patterns, names, titles and alphabets for detecting and replacing PII."""

# Common given names by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Aisha Alice Amanda Angela Anna Barbara Camille Carmen Catherine Charlotte Claudia Elena"
        " Elizabeth Emily Emma Fatima Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen"
        " Laura Linda Lisa Lucía Margaret Maria Marie Mary Mei Monika Nancy Nathalie Olivia"
        " Patricia Priya Sarah Sophie Susan Yuki"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Alexander Ali Andrew Anthony Antonio Benjamin Brian Carlos Charles Christopher"
        " Daniel David Edward François George Hans Henry Hiroshi Jacques James Javier John Joseph"
        " José Juan Jürgen Kevin Klaus Lars Ludwig Luis Mark Matthew Michael Miguel Mohammed"
        " Nicolas Paul Peter Pierre Rahul Richard Robert Stefan Thomas Wei William"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
    ("Arabic", "female"): "خديجة زينب عائشة فاطمة ليلى مريم".split(),
    ("Arabic", "male"): "إبراهيم أحمد خالد محمد مصطفى يوسف".split(),
    ("Devanagari", "female"): "अनीता प्रिया सुनीता".split(),
    ("Devanagari", "male"): "अमित राजेश राहुल".split(),
}
# Common surnames, used to detect names that are inverted ("Smith, John") or start with an initial.
SURNAMES = (
    "Brown Davis Garcia Johnson Jones Khan Kim Lee Lopez Martin Miller Müller Nguyen Patel"
    " Rodriguez Schmidt Singh Smith Taylor Wang Williams Wilson Zhang"
).split()
_HAN_SURNAMES = "王李张刘陈杨黄赵周吴徐孙朱胡郭林"

# Titles that precede a name, keyed by the gender they imply.
TITLES = {
    "female": "Frau|Madame|Miss|Mme|Mrs|Ms|Señora|Sra|Госпожа|السيدة|श्रीमती",
    "male": "Herr|Monsieur|Mr|Señor|Sir|Господин|السيد|श्री",
    "unisex": "Doctor|Dr|Prof|Professor|الدكتور",
}
# Abbreviated titles that may end in a period.
SHORT_TITLES = "Dr|Mr|Mrs|Ms|Prof|Sra"
# Titles that follow a Chinese name.
HAN_TITLES = {
    "female": "女士|小姐|太太",
    "male": "先生",
    "unisex": "教授|博士|医生|老师",
}
# Other phrases that introduce a name, in lowercase.
NAME_INTRO_PHRASES = "name is|signed by|written by|m'appelle|me llamo|name ist"
# Particles that are part of a name but do not identify the person.
NAME_PARTICLES = "al|bin|bint|da|de|del|den|der|di|dos|du|el|la|le|van|von|بن|بنت"
# Words that may be capitalized in a heading but are not part of the preceding name.
FUNCTION_WORDS = "and|as|at|by|for|from|has|in|is|of|on|or|says|the|to|was|with"

# Surname suffixes that indicate gender and are therefore preserved in surrogates.
GENDERED_ENDINGS = (
    "a|dóttir|ev|eva|ov|ova|ová|ska|ski|son|а|ая|ев|ева|ий|ин|ина|ов|ова|ας|ης|ος|ου"
)
# The last letter of a generated given name (female, then male), by script.
GIVEN_NAME_ENDINGS = {
    "Latin": "ao",
    "Cyrillic": "ар",
    "Greek": "ας",
    "Arabic": "ةد",
    "Devanagari": "ीश",
    "Han": "芳伟",
}

# Replacement alphabets by character class. The first matching class is used.
ALPHABETS = {
    r"\p{N}": "0123456789",
    "[aeiouyà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghklmnprstvz",
    "[аеёиоуыэюя]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрст",
    "[αάεέηήιίοόυύωώ]": "αεηιο",
    r"\p{IsGreek}": "βγδκλμνπρτφχ",
    r"\p{IsArmenian}": "աբգդելմնորս",
    r"\p{IsGeorgian}": "აბგდელმნორს",
    r"\p{IsHebrew}": "בגדהלמנסרשת",
    r"\p{IsArabic}": "بتجحدرسعلمن",
    r"[\p{IsDevanagari}&&\p{M}]": "ािीुेो",
    r"\p{IsDevanagari}": "कगजतदनपबमरलवस",
    r"[\p{IsBengali}&&\p{M}]": "ািীুে",
    r"\p{IsBengali}": "কগজতদনপবমরলস",
    r"[\p{IsTamil}&&\p{M}]": "ாிீுே",
    r"\p{IsTamil}": "கசடதநபமயரலவ",
    r"\p{IsThai}": "กงจชดตนบปมรลวส",
    r"\p{IsHangul}": "김이박최정민서준지현수영",
    r"\p{IsHiragana}": "あかきこさたなのまみゆり",
    r"\p{IsKatakana}": "アカキコサタナノマミユリ",
    f"[{_HAN_SURNAMES}]": _HAN_SURNAMES,
    r"\p{IsHan}": "明华文平志建国海晓宁安欣",
    r"\p{L}": "bcdfghklmnprstvz",
}
HEX_ALPHABETS = {"[0-9]": "123456789", "[a-f]": "abcdef"}

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}+"
_WORD_CHARS = r"\p{L}\p{M}\p{N}"

# PII kinds that are detectable by format. If several patterns match, the first takes precedence.
PII_PATTERNS = {
    "email": (
        rf"[\p{{L}}\p{{N}}][{_WORD_CHARS}._%+-]{{0,63}}+"
        rf"@(?:[{_WORD_CHARS}-]{{1,63}}+\.){{1,8}}[\p{{L}}\p{{M}}]{{2,24}}"
    ),
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?",
    # Check digits are not validated, because a mistyped number is nearly as sensitive.
    "card": r"\d{4}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{5}",
    "national_id": r"\d{3}-\d{2}-\d{4}",
    "ip": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": (
        rf"(?=[A-Fa-f:]{{0,20}}+\d)"
        rf"(?:(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}})"
    ),
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){7,12}"
        r"|0[1-9]\d{0,3}[ -]\d{3,4}[ -]?\d{3,4}|0[1-9](?: \d\d){4}"
    ),
    "secret": r"(?=[A-Za-z_-]{0,200}+\d)[\w-]{20,200}+",
}
# Required preceding context for overly generic formats. The lookahead is only an optimization.
_CONTEXT_PATTERNS = {
    "secret": r"(?=[\w-]{20})(?<=(?i:key|token|secret|password|bearer)\W{1,12})"
}

WORD_START = f"(?<![{_WORD_CHARS}])"
WORD_END = f"(?![{_WORD_CHARS}])"
_ANY_PII_PATTERN = "|".join(
    _CONTEXT_PATTERNS.get(kind, "") + pattern for kind, pattern in PII_PATTERNS.items()
)
# Optimization only: the leading lookarounds skip plain lowercase words.
STRUCTURED_PII_PATTERN = (
    rf"(?<![a-z])(?![a-z]++[ ,]){WORD_START}(?:{_ANY_PII_PATTERN}){WORD_END}"
)

# These scripts have no capitalization, so any word is a name candidate.
CASELESS_LETTER_PATTERN = r"[ء-ٟऀ-ॣ]"
_CAPITALIZED_WORD_PATTERN = r"\p{Lu}[\p{L}\p{M}]{1,39}+"
INITIAL_PATTERN = r"\p{Lu}(?=\. ?\p{Lu})"
NAME_PART_PATTERN = rf"{WORD_START}(?:{_CAPITALIZED_WORD_PATTERN}|{INITIAL_PATTERN}|{CASELESS_LETTER_PATTERN}{{2,40}}+){WORD_END}"
# Chinese has no spaces, so match a surname plus up to two characters, before a title or standalone.
HAN_NAME_PATTERN = (
    rf"[{_HAN_SURNAMES}](?:\p{{IsHan}}{{0,2}}?(?={'|'.join(HAN_TITLES.values())})"
    rf"|(?<![\p{{IsHan}}&&[^叫]].)\p{{IsHan}}{{1,2}}(?!\p{{IsHan}}))"
)
