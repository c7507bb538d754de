"""Streaming ingestion of crawl responses that keeps the latest valid record for each URL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagekin.scratch import resolve_output_folder
from pagekin.sources.responses import check_responses
from pagekin.sources.tables import StateTable
from pagekin.sources.wiki import SCHEMAS, WikiDataset
from pagekin.streaming.schedule import Schedule

_RECORDS_SCHEMA = (
    "href string, n_responses bigint, last_response_id bigint, last_error string,"
    " good_response_id bigint, good_body string"
)
_QUARANTINE_SCHEMA = f"{SCHEMAS['api_responses']}, error string"


def stream_response_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    schedule: Schedule = Schedule(),
) -> DataFrame:
    """Upsert each URL's latest outcome and latest valid body into the ``records`` table.

    A failed response never overwrites a valid body. Each invalid response is written to
    ``quarantine`` once, and the ``seen`` table stores response ids for deduplication.
    """
    wiki = WikiDataset(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir)
    seen_table, quarantine_table = (
        StateTable(
            spark, f"{output_path}/{name}", schema, ["response_id"], append_only=True
        )
        for name, schema in (
            ("seen", "response_id bigint"),
            ("quarantine", _QUARANTINE_SCHEMA),
        )
    )
    records_table = StateTable(
        spark, f"{output_path}/records", _RECORDS_SCHEMA, ["href"]
    )

    def process_batch(responses_df: DataFrame, batch_id: int) -> None:
        new_responses_df = seen_table.unseen(
            responses_df.filter("kind != 'listing'"), before=batch_id
        )
        new_responses_df = check_responses(new_responses_df)
        updates_df = new_responses_df.selectExpr(
            "href",
            "1 AS n_responses",
            "response_id AS last_response_id",
            "error AS last_error",
            "if(error IS NULL, response_id, NULL) AS good_response_id",
            "if(error IS NULL, body, NULL) AS good_body",
        )
        existing_df = records_table.read(before=batch_id, matching=new_responses_df)
        merged_df = (
            updates_df.unionByName(existing_df)
            .groupBy("href")
            .agg(
                F.expr("sum(n_responses) AS n_responses"),
                F.expr("max(last_response_id) AS last_response_id"),
                F.expr("max_by(last_error, last_response_id) AS last_error"),
                F.expr("max(good_response_id) AS good_response_id"),
                F.expr("max_by(good_body, good_response_id) AS good_body"),
            )
        )
        records_table.merge(merged_df, batch_id)
        quarantine_table.merge(new_responses_df.filter("error IS NOT NULL"), batch_id)
        seen_table.merge(new_responses_df, batch_id)

    schedule.run(wiki, "api_responses", process_batch, output_path)
    return records_table.read()
