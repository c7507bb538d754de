"""Jobs that answer reader searches and generate suggestions and match explanations for editors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagekin.functions.text import clean_text
from pagekin.operators.corpus import (
    DOCUMENT_KEY,
    PDF_SUFFIX,
    get_file_summaries,
    explode_tokens,
)
from pagekin.operators.matching import SimilaritySearch, as_candidates, neighbors
from pagekin.operators.skew import lookup, disable_broadcast
from pagekin.operators.word_analysis import contributing_words
from pagekin.plans.inputs import (
    DEFAULT_NEIGHBOR_LIMIT,
    load_exported_documents,
    load_search_phrases,
    load_pretrained_model,
)
from pagekin.scratch import materialize
from pagekin.sources.responses import ENTITY_PATH
from pagekin.sources.wiki import WikiDataset


def phrase_search(
    spark: SparkSession, data_dir: str, *, limit: int = DEFAULT_NEIGHBOR_LIMIT
) -> DataFrame:
    """Return the most similar documents in the reader's workspace for each free-text query."""
    wiki = WikiDataset(spark, data_dir)
    model = load_pretrained_model(wiki)
    phrases = materialize(
        model.embed(load_search_phrases(wiki).filter("workspace IS NOT NULL"))
    )
    documents = materialize(model.embed(load_exported_documents(wiki)))
    return (
        SimilaritySearch(by=["workspace"], limit=limit)
        .matches(phrases, documents)
        .drop("workspace")
    )


def search_word_synonyms(
    spark: SparkSession, data_dir: str, *, limit: int = 5
) -> DataFrame:
    """Find the nearest words in the pretrained model for each in-vocabulary search term."""
    wiki = WikiDataset(spark, data_dir)
    word_vectors = wiki.table("word_vectors")
    search_terms = (
        explode_tokens(load_search_phrases(wiki))
        .groupBy("word")
        .agg(F.expr("count(DISTINCT request_id) AS n_requests"))
    )
    synonyms = SimilaritySearch(limit=limit, differ={"word": "synonym"}).matches(
        materialize(search_terms.join(word_vectors, "word")),
        word_vectors.withColumnRenamed("word", "synonym"),
    )
    return synonyms.select("word", "synonym", "score", "rank", "n_requests")


def link_suggestions(
    spark: SparkSession, data_dir: str, *, limit: int = 3
) -> DataFrame:
    """Suggest the top neighbors that a page does not link to yet, flagging those that link back."""
    wiki = WikiDataset(spark, data_dir)
    max_quotes = (
        wiki.table("wiki_listing")
        .selectExpr("nvl(max(regexp_count(id, '\"')), 0)")
        .first()[0]
    )
    documents = load_exported_documents(wiki, "content").select(
        *DOCUMENT_KEY, "text", _extract_linked_ids("content", max_quotes).alias("links")
    )
    vectors = load_pretrained_model(wiki).embed_once(documents)
    suggestions = SimilaritySearch(
        by=["workspace"], limit=limit, differ={"links": "neighbor_id"}
    ).matches(
        vectors.withColumn("links", F.expr("array_append(links, doc_id)")),
        as_candidates(vectors.drop("links")),
    )
    backlinks = vectors.selectExpr(
        "workspace",
        "explode(links) AS doc_id",
        "doc_id AS neighbor_id",
        "true AS linked_back",
    )
    with_backlinks = suggestions.drop("links").join(
        backlinks, [*DOCUMENT_KEY, "neighbor_id"], "left"
    )
    return with_backlinks.fillna({"linked_back": False})


def _extract_linked_ids(content_col: str, max_quotes: int) -> Column:
    """Extract distinct candidate ids: substrings between the entity path and a double quote.

    An id may itself contain quotes, so a single regex pass captures the text after each path
    through up to ``max_quotes + 1`` quotes. Each prefix that ends before a quote is a candidate.
    """
    pattern = f'{ENTITY_PATH[:-1]}(?=/((?:[^"]*+"){{1,{max_quotes + 1}}}+))'

    def extract_prefixes(segment: Column) -> Column:
        quote = F.lit('"')
        quote_counts = F.sequence(F.lit(1), F.regexp_count(segment, quote))
        return F.transform(
            quote_counts,
            lambda n: F.call_function("substring_index", segment, quote, n),
        )

    candidate_ids = F.flatten(
        F.transform(F.regexp_extract_all(content_col, F.lit(pattern)), extract_prefixes)
    )
    return F.array_distinct(F.coalesce(candidate_ids, F.array()))


def attachment_suggestions(
    spark: SparkSession, data_dir: str, *, limit: int = 3
) -> DataFrame:
    """Suggest for each page the most similar PDFs attached to other pages in its workspace."""
    wiki = WikiDataset(spark, data_dir)
    model = load_pretrained_model(wiki)
    pdf_hrefs = F.filter("files", lambda file: file["name"].endswith(PDF_SUFFIX))[
        "href"
    ]
    documents = load_exported_documents(wiki, "files").select(
        *DOCUMENT_KEY, "text", F.expr("files.href AS attached"), pdf_hrefs.alias("pdfs")
    )
    vectors = materialize(model.embed(documents))

    candidate_pdfs = vectors.selectExpr(
        "workspace", "explode(pdfs) AS file_href"
    ).distinct()
    summaries = lookup(
        candidate_pdfs, get_file_summaries(wiki.table("wiki_files")), ["file_href"]
    )
    pdf_texts = summaries.select(
        "workspace", "file_href", clean_text("summary").alias("text")
    )
    search = SimilaritySearch(
        by=["workspace"], limit=limit, differ={"attached": "file_href"}
    )
    return search.matches(
        vectors.drop("pdfs"), materialize(model.embed(pdf_texts))
    ).drop("attached")


def match_explanations(
    spark: SparkSession, data_dir: str, *, limit: int = 5
) -> DataFrame:
    """Return the words in each document that contribute most to the score of its top match."""
    wiki = WikiDataset(spark, data_dir)
    model = load_pretrained_model(wiki)
    documents = materialize(load_exported_documents(wiki))
    vectors = materialize(model.embed(documents))
    top_matches = neighbors(vectors, limit=1).drop("score", "rank")
    match_vectors = lookup(
        top_matches,
        disable_broadcast(as_candidates(vectors)),
        ["workspace", "neighbor_id"],
    )
    top_words = contributing_words(
        documents.join(match_vectors, DOCUMENT_KEY), model, limit
    )
    return top_words.selectExpr(
        *DOCUMENT_KEY, "neighbor_id", "word", "score AS contribution", "rank"
    )
