"""Jobs that fetch, parse, look up and audit raw wiki API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagekin.operators.skew import latest_per_key
from pagekin.scratch import resolve_output_folder
from pagekin.sources.crawl import Crawler, fetch_linked_records
from pagekin.sources.responses import (
    ENTITY_PATH,
    as_id_table,
    check_responses,
    failed_responses,
    listing_entries,
    look_up_content,
    parse_responses,
    with_content_json,
)
from pagekin.sources.tables import SnapshotTable
from pagekin.sources.transport import Fetching, Token, Transport
from pagekin.sources.wiki import RECORDED_API_URL, WikiDataset


def workspace_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the listing responses into an ordered table of entity ids and links.

    Writes the ``listing`` and ``quarantine`` tables and returns ``listing``.
    """
    output_path = resolve_output_folder(spark, output_dir)
    responses = (
        WikiDataset(spark, data_dir).table("api_responses").filter("kind = 'listing'")
    )
    parsed = parse_responses(responses.dropDuplicates(["response_id"]))
    SnapshotTable(spark, f"{output_path}/quarantine").replace(failed_responses(parsed))
    return SnapshotTable(spark, f"{output_path}/listing").replace(
        listing_entries(parsed)
    )


def linked_record_fetch(
    spark: SparkSession,
    data_dir: str,
    *,
    transport: Transport | None = None,
    token: Token = None,
) -> DataFrame:
    """Fetch every listed entity and its PDF records, returning one row per link.

    A failed request yields a row with ``error`` set. Without a ``transport``, the recorded
    responses are replayed. The bearer ``token`` is passed to the transport and never appears in
    any output.
    """
    wiki = WikiDataset(spark, data_dir)
    listings = (
        wiki.table("api_responses")
        .filter("kind = 'listing'")
        .dropDuplicates(["response_id"])
    )
    fetch = Crawler(wiki, None, transport, token, Fetching(attempts=1)).visit()
    records = fetch_linked_records(parse_responses(listings, with_links=True), fetch)
    return records.select("kind", "href", "status", "body", "error")


def entity_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each link's latest entity or file response into typed tables.

    Writes the ``entities`` and ``files`` tables. Links whose latest response failed or is malformed
    go to ``quarantine``. Returns each entity's content with its JSON type and file count.
    """
    output_path = resolve_output_folder(spark, output_dir)
    responses = (
        WikiDataset(spark, data_dir)
        .table("api_responses")
        .filter("kind IN ('entity', 'file')")
    )
    parsed = parse_responses(latest_per_key(responses, ["kind", "href"], "response_id"))
    entities = parsed.filter("error IS NULL AND kind = 'entity'")
    files = parsed.filter("error IS NULL AND kind = 'file'")

    SnapshotTable(spark, f"{output_path}/entities").replace(
        entities.select("href", "content", "files")
    )
    SnapshotTable(spark, f"{output_path}/files").replace(
        files.select("href", "summary")
    )
    SnapshotTable(spark, f"{output_path}/quarantine").replace(failed_responses(parsed))
    return entities.selectExpr(
        "href",
        "response_id",
        "content",
        "content_type",
        "nvl(array_size(files), 0) AS n_files",
    )


def entity_content_lookup(
    spark: SparkSession, data_dir: str, *, entity_id: str | None = None
) -> DataFrame:
    """Return the raw ``content`` field, as JSON text, of each entity in ``reader_requests``.

    If ``entity_id`` is set, only that entity is looked up.
    """
    wiki = WikiDataset(spark, data_dir)
    if entity_id is not None:
        return look_up_content(wiki.table("api_responses"), entity_id)
    requests = (
        wiki.table("reader_requests")
        .filter("id IS NOT NULL")
        .select("request_id", "id")
    )
    return look_up_content(wiki.table("api_responses"), requests.distinct())


def entity_content_fetch(
    spark: SparkSession,
    data_dir: str,
    *,
    entity_id: str | DataFrame | None = None,
    base_url: str | None = None,
    transport: Transport | None = None,
    token: Token = None,
    fetching: Fetching = Fetching(attempts=1),
) -> DataFrame:
    """Fetch entities from the API and return each one's raw ``content`` or fetch error.

    ``entity_id`` is a single id or a DataFrame with an ``id`` column, and defaults to all ids in
    ``reader_requests``. Each distinct id is requested once: through ``transport`` if set, otherwise
    over HTTP from ``base_url`` if set, otherwise from the recorded responses. The ``token`` never
    appears in any output.
    """
    wiki = WikiDataset(spark, data_dir)
    requested_ids = (
        wiki.table("reader_requests")
        if entity_id is None
        else as_id_table(spark, entity_id)
    )
    url_prefix = F.lit((base_url or RECORDED_API_URL).rstrip("/") + ENTITY_PATH)
    links = (
        requested_ids.select("id")
        .dropna()
        .distinct()
        .withColumn("href", F.concat(url_prefix, "id"))
    )
    responses = Crawler(wiki, base_url, transport, token, fetching).visit()(
        links.select("href")
    )
    fetched = with_content_json(
        links.join(responses, "href").withColumn("kind", F.lit("entity"))
    )
    return fetched.select("id", "href", "status", "error", "content_json")


def fetch_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report crawl completeness per workspace and request kind.

    A link is failing if its latest response failed, and recovered if only earlier ones did.
    """
    responses = (
        WikiDataset(spark, data_dir)
        .table("api_responses")
        .dropDuplicates(["response_id"])
    )
    link_stats = (
        check_responses(responses, keep_bodies=False)
        .groupBy("workspace", "kind", "href")
        .agg(
            F.expr("count(*) AS requests"),
            F.expr("count(error) AS failures"),
            F.expr("max_by(error IS NOT NULL, response_id) AS is_failing"),
            F.expr("max(fetched_at) AS fetched_at"),
        )
    )
    return link_stats.groupBy("workspace", "kind").agg(
        F.expr("sum(requests) AS n_requests"),
        F.expr("sum(failures) AS n_failed"),
        F.expr("count(*) AS n_links"),
        F.expr("count_if(is_failing) AS links_failing"),
        F.expr("count_if(failures > 0 AND NOT is_failing) AS links_recovered"),
        F.expr("max(fetched_at) AS last_fetched_at"),
    )
