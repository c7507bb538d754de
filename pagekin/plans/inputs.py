"""Input loading and preprocessing steps shared across jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagekin.functions.text import clean_text, has_words
from pagekin.functions.vectors import has_direction
from pagekin.operators.arrow import small_arrow_batches
from pagekin.operators.corpus import DOCUMENT_KEY, assemble_pages, get_listed_documents
from pagekin.operators.embedding import Embedder, WordModel
from pagekin.operators.skew import lookup, disable_broadcast, filter_by_keys, spread
from pagekin.scratch import materialize
from pagekin.sources.responses import crawled_export
from pagekin.sources.wiki import WikiDataset

# Default maximum number of neighbors shown per page.
DEFAULT_NEIGHBOR_LIMIT = 10
# Minimum score for two documents to count as similar.
DEFAULT_MIN_SCORE = 0.9
# Dimension of the precomputed vectors in the embeddings table.
EMBEDDING_WIDTH = 64


def load_exported_pages(wiki: WikiDataset) -> DataFrame:
    """Load each exported entity with its content and PDF summaries concatenated into ``text``.

    If ``wiki`` is scoped to one workspace, the scans are filtered to that workspace's listed
    entities and their files.
    """
    entities = wiki.table("wiki_entities")
    files = wiki.table("wiki_files")
    if wiki.workspace is not None:
        entities = filter_by_keys(entities, wiki.table("wiki_listing").select("href"))
        files = filter_by_keys(
            files, entities.selectExpr("explode(files.href) AS href")
        )
    return assemble_pages(entities, files)


def load_exported_documents(wiki: WikiDataset, *extra_cols: str) -> DataFrame:
    """The export's documents as ``workspace, doc_id, text``.

    ``also`` may add the listing entry's ``seq`` and the page's raw ``content`` and ``files``.
    """
    documents = get_listed_documents(
        wiki.table("wiki_listing"), load_exported_pages(wiki)
    )
    return documents.select(*DOCUMENT_KEY, *extra_cols, "text")


def build_crawled_documents(parsed_responses: DataFrame) -> DataFrame:
    """The documents that a crawl's parsed responses amount to: ``workspace, doc_id, text``."""
    listing, entities, files = crawled_export(parsed_responses)
    return get_listed_documents(listing, assemble_pages(entities, files)).select(
        *DOCUMENT_KEY, "text"
    )


def load_pretrained_model(wiki: WikiDataset, table: str = "word_vectors") -> WordModel:
    """Load a pretrained word model from ``table``, which defaults to the current model."""
    return WordModel(wiki.table(table))


def load_pretrained_embedder(wiki: WikiDataset) -> Embedder:
    """Return a function that embeds texts with the current model and materializes the vectors."""
    model = load_pretrained_model(wiki)

    def embed(texts: DataFrame) -> DataFrame:
        with small_arrow_batches(texts.sparkSession):
            return materialize(model.embed(texts))

    return embed


def load_exported_vectors(wiki: WikiDataset, *extra_cols: str) -> DataFrame:
    """Embed the exported documents with the pretrained model and materialize the result."""
    return load_pretrained_embedder(wiki)(load_exported_documents(wiki, *extra_cols))


def load_search_phrases(wiki: WikiDataset) -> DataFrame:
    """Load deduplicated requests whose phrase has tokens, as ``request_id, workspace, text``."""
    requests = wiki.table("reader_requests").filter(has_words("phrase"))
    deduplicated = requests.dropDuplicates(["request_id"])
    return deduplicated.select(
        "request_id", "workspace", clean_text("phrase").alias("text")
    )


def load_rated_pairs(
    wiki: WikiDataset, documents: DataFrame, value_col: str = "vector"
) -> DataFrame:
    """Left join each rating to the ``value_col`` column of both its documents.

    The second document's column is named ``other_<value_col>``. Unknown documents yield null.
    """
    documents = disable_broadcast(documents)
    source_docs = documents.selectExpr("workspace", "doc_id AS id", value_col)
    target_docs = documents.selectExpr(
        "workspace", "doc_id AS other_id", f"{value_col} AS other_{value_col}"
    )
    pairs = lookup(wiki.table("pair_ratings"), source_docs, ["workspace", "id"], "left")
    return lookup(pairs, target_docs, ["workspace", "other_id"], "left")


def load_plain_documents(wiki: WikiDataset) -> DataFrame:
    """Load and clean the plain-text documents that have tokens, using ``source`` as workspace."""
    texts = spread(wiki.table("documents").filter(has_words("text")))
    return texts.select(
        F.expr("source AS workspace"), "doc_id", clean_text("text").alias("text")
    )


def load_precomputed_vectors(
    wiki: WikiDataset, width: int = EMBEDDING_WIDTH
) -> DataFrame:
    """Load the finite, nonzero embeddings of dimension ``width`` as ``doc_id, label, vector``."""
    embeddings = wiki.table("embeddings").filter(F.array_size("embedding") == width)
    vectors = embeddings.filter(has_direction("embedding"))
    return vectors.selectExpr(
        "vec_id AS doc_id", "label", "embedding::array<double> AS vector"
    )
