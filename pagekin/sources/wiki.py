"""Batch and streaming readers for the input tables, each with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# The only message in refresh_messages that triggers a rebuild.
BUILD_MESSAGE = "RunVectorBuildJob"
# Base URL of the API whose responses are recorded in api_responses.
RECORDED_API_URL = "https://wiki.example/api/v1"

WORD_VECTORS_SCHEMA = "word string, vector array<double>"

SCHEMAS = {
    "wiki_listing": "seq bigint, workspace string, id string, href string",
    "wiki_entities": "href string, content string, files array<struct<name string, href string>>",
    "wiki_files": "href string, summary string",
    "wiki_changes": (
        "seq bigint, workspace string, id string, content string, deleted boolean,"
        " changed_at timestamp, received_at timestamp"
    ),
    "api_responses": (
        "response_id bigint, workspace string, kind string, href string, fetched_at timestamp,"
        " status int, body string"
    ),
    "refresh_messages": "message_id bigint, workspace string, sent_at timestamp, message string",
    "reader_requests": (
        "request_id bigint, requested_at timestamp, workspace string, id string, phrase string"
    ),
    "pair_ratings": (
        "rating_id bigint, workspace string, id string, other_id string, related boolean,"
        " rated_at timestamp"
    ),
    "word_vectors": WORD_VECTORS_SCHEMA,
    "word_vectors_next": WORD_VECTORS_SCHEMA,
    "documents": "doc_id bigint, text string, source string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


@dataclass(frozen=True)
class WikiDataset:
    """A directory of input tables, each stored as a ``<name>.parquet`` file or directory.

    If ``workspace`` is set, tables that have a ``workspace`` column are filtered to it.
    """

    spark: SparkSession
    data_dir: str
    workspace: str | None = None

    def __post_init__(self):
        if not self.data_dir:
            raise ValueError("The folder of the input tables, data_dir, is required")

    def table(self, name: str) -> DataFrame:
        """Read the table's current contents as a batch DataFrame."""
        reader = self.spark.read.schema(SCHEMAS[name])
        return self._in_scope(reader.parquet(f"{self.data_dir}/{name}.parquet"))

    def files(self, name: str) -> DataFrame:
        """List each file's ``path``, ``modificationTime`` and ``length`` without opening it."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        return reader.load(f"{self.data_dir}/{name}.parquet").drop("content")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that also picks up files added later."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source accepts a single file only as a glob, so wrap the name in braces.
        return self._in_scope(reader.parquet(f"{self.data_dir}/{{{name}.parquet}}"))

    def _in_scope(self, df: DataFrame) -> DataFrame:
        if self.workspace is None or "workspace" not in df.columns:
            return df
        return df.filter(df["workspace"] == self.workspace)
