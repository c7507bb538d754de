"""Read and write the published index: one ``<workspace>.json`` per workspace, keyed by document id.

Each document is on its own line, so a large file can be split across tasks when read::

    {
    "d1":"d7:1.0000,d2:0.9487",
    "d5":""
    }
"""

import re
import uuid
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagekin.filesystem import (
    list_empty_files,
    ensure_directory,
    resolve_arrow_path,
    work_folder,
)
from pagekin.functions.json_values import parse_complete, string_value
from pagekin.kernels.arrays import Columns, column, find_run_starts, take
from pagekin.operators.arrow import map_batches
from pagekin.operators.corpus import DOCUMENT_KEY
from pagekin.operators.skew import (
    broadcast_if_small,
    lookup,
    disable_broadcast,
    with_running_aggregates,
    filter_by_keys,
    task_count,
)
from pagekin.scratch import materialize
from pagekin.session import temporary_setting
from pagekin.sources.workspace_folders import MAX_NAMED

_WORKSPACE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][\w.-]*")
# Terminates every string-valued member of a JSON object except the last.
_SPLIT_DELIMITER = '",'
_ENTRY_PATTERN = r"(?s)^(.*):(\d\.\d{4})\z"
# Part files stay on disk alongside the output until all are merged, since task retries need them.
# Consecutive lists repeat the same ids, but lower compression levels miss that in long lists.
_PART_FILE_CODEC = "zstd", 4
# Neighbor lists grow with the workspace, so limit batches by bytes rather than by row count.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch", "8m"


class ImportResult(NamedTuple):
    """What could be read, and what was set aside as ``workspace, doc_id, problem, found``."""

    rows: DataFrame
    rejected: DataFrame


def publish_index(
    lists_df: DataFrame, workspaces_df: DataFrame, index_dir: str
) -> None:
    """Write or overwrite each workspace's index file, leaving all other files unchanged.

    The tasks that compute the neighbor lists write them directly to part files, so only file names
    are shuffled. One task per workspace then merges the parts into a hidden temporary file and
    renames it atomically, so readers never see a partially written file.

    Args:
        lists_df: ``workspace, doc_id, neighbors``.
        workspaces_df: any DataFrame with a ``workspace`` column. A workspace with no neighbor
            lists gets an empty JSON object.
    """
    spark = lists_df.sparkSession
    target = ensure_directory(spark, index_dir)
    with (
        work_folder(spark, target) as staging,
        temporary_setting(spark, *_ARROW_BATCH_SETTING),
    ):
        members_df = lists_df.selectExpr(
            "workspace", "to_json(map(string(doc_id), neighbors)) AS member"
        )
        write_parts = partial(_write_part_files, staging=staging)
        parts_df = map_batches(
            members_df, write_parts, "workspace string, piece string"
        )
        manifest_df = (
            parts_df.unionByName(
                workspaces_df.select("workspace").distinct(), allowMissingColumns=True
            )
            .repartition(task_count(lists_df), "workspace")
            .groupBy("workspace")
            .agg(F.expr("collect_list(piece) AS pieces"))
        )
        merge_parts = partial(_merge_part_files, staging=staging, target=target)
        map_batches(manifest_df, merge_parts, "workspace string").write.format(
            "noop"
        ).mode("append").save()


def _write_part_files(batch: pa.Table, staging: str) -> Columns:
    """Write one part file per workspace in the batch. A retried task writes new part files."""
    filesystem, staging_dir = resolve_arrow_path(staging)
    sort_order = pc.sort_indices(batch["workspace"]).to_numpy()
    group_starts = find_run_starts(batch["workspace"].to_numpy()[sort_order])
    members = batch.select(["member"])
    options = pa.ipc.IpcWriteOptions(
        compression=pa.Codec(*_PART_FILE_CODEC), use_threads=False
    )
    part_names = [uuid.uuid4().hex for _ in group_starts]
    for part_name, indices in zip(
        part_names, np.split(sort_order, group_starts[1:]), strict=True
    ):
        is_contiguous = indices[-1] - indices[0] + 1 == len(indices)
        with (
            filesystem.open_output_stream(f"{staging_dir}/{part_name}") as file,
            pa.ipc.new_stream(file, members.schema, options=options) as writer,
        ):
            writer.write(
                members.slice(indices[0], len(indices))
                if is_contiguous
                else members.take(indices)
            )
    return {**take(batch, ["workspace"], sort_order[group_starts]), "piece": part_names}


def _merge_part_files(batch: pa.Table, staging: str, target: str) -> Columns:
    filesystem, staging_dir = resolve_arrow_path(staging)
    _, target_dir = resolve_arrow_path(target)
    for row in batch.to_pylist():
        if not _WORKSPACE_NAME_PATTERN.fullmatch(row["workspace"]):
            raise ValueError(
                f"The workspace {row['workspace']!r} cannot be a file name"
            )
        temp_path = f"{staging_dir}/{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as file:
            file.write(b"{")
            separator = b"\n"
            for part_name in row["pieces"]:
                with filesystem.open_input_stream(
                    f"{staging_dir}/{part_name}"
                ) as part_file:
                    members = column(pa.ipc.open_stream(part_file).read_all(), "member")
                for index in pc.sort_indices(members).to_pylist():
                    file.write(separator)
                    file.write(members[index].as_buffer()[1:-1])
                    separator = b",\n"
            file.write(b"\n}" if row["pieces"] else b"}")
        filesystem.move(temp_path, f"{target_dir}/{row['workspace']}.json")
    return take(batch, ["workspace"])


def read_index(
    spark: SparkSession, index_dir: str, only: DataFrame | None = None
) -> DataFrame:
    """Read the files that ``publish_index`` wrote as ``workspace, doc_id, neighbors``.

    With ``only``, just the files of those rows' workspaces are opened.
    """
    json_expr = """CASE
        WHEN NOT startswith(value, '"') THEN value
        WHEN endswith(value, ',') THEN concat('{', left(value, length(value) - 1), '}')
        ELSE concat('{', value, '}')
    END"""
    members_expr = (
        f"from_json({json_expr}, 'map<string, string>', map('mode', 'FAILFAST'))"
    )
    lines_df = _read_text(spark, index_dir).filter("value NOT IN ('{', '}')")
    lines_df = (
        lines_df
        if only is None
        else filter_by_keys(lines_df, only.select("workspace"), MAX_NAMED)
    )
    return lines_df.selectExpr(
        "workspace", f"explode({members_expr}) AS (doc_id, neighbors)"
    )


def with_published_neighbors(vectors_df: DataFrame, index_dir: str) -> DataFrame:
    """Join each document with its ``neighbors`` from the published index files."""
    published_df = read_index(vectors_df.sparkSession, index_dir, only=vectors_df)
    return disable_broadcast(vectors_df).join(published_df, DOCUMENT_KEY)


def read_and_validate_index(spark: SparkSession, index_dir: str) -> ImportResult:
    """Read index files of any origin, size and JSON layout as ``workspace, doc_id, neighbors``.

    Every file is shared among tasks by cutting it at each quote and comma, even if it is one line.
    If all parts then parse as members, every cut lay between two members. In any other file the
    cuts inside a member are undone, and only a file that still does not parse is malformed.
    """
    position_expr = (
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place"
    )
    parts_df = materialize(
        _read_text(spark, index_dir, position_expr, lineSep=_SPLIT_DELIMITER)
    )
    parsed_df, retry_df = _parse_parts(parts_df)
    malformed_df = retry_df
    if not retry_df.isEmpty():
        reparsed_df, malformed_df = _parse_parts(
            _merge_incomplete_parts(filter_by_keys(parts_df, retry_df))
        )
        valid_df = lookup(parsed_df, retry_df, ["workspace"], "left_anti")
        parsed_df = valid_df.unionByName(
            lookup(reparsed_df, malformed_df, ["workspace"], "left_anti")
        )
    # Spark's readers skip zero-byte files.
    empty_workspaces = [
        (name[:-5],)
        for name in list_empty_files(spark, index_dir)
        if name.endswith(".json")
    ]
    if empty_workspaces:
        malformed_df = malformed_df.union(
            spark.createDataFrame(empty_workspaces, "workspace string")
        )

    values_df = parsed_df.selectExpr("workspace", "explode(members) AS (doc_id, value)")
    values_df = values_df.withColumn("neighbors", string_value("value"))

    rejected_files_df = malformed_df.selectExpr(
        "workspace", "'malformed_file' AS problem"
    )
    rejected_lists_df = values_df.filter("neighbors IS NULL").selectExpr(
        "workspace", "doc_id", "'malformed_list' AS problem", "to_json(value) AS found"
    )
    return ImportResult(
        values_df.filter("neighbors IS NOT NULL").drop("value"),
        rejected_lists_df.unionByName(rejected_files_df, allowMissingColumns=True),
    )


def _read_text(
    spark: SparkSession, index_dir: str, *extra_exprs: str, **options
) -> DataFrame:
    text_df = spark.read.text(str(index_dir), pathGlobFilter="*.json", **options)
    workspace_expr = (
        "left(_metadata.file_name, length(_metadata.file_name) - length('.json'))"
    )
    return text_df.selectExpr(
        f"{workspace_expr} AS workspace", "_metadata.file_size", "value", *extra_exprs
    )


def _parse_parts(parts_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each part's parsed ``members``, and the workspaces with a part that fails to parse."""
    bounds_df = parts_df.groupBy("workspace").agg(
        F.expr("min(place) AS first"),
        F.expr("max(place) AS last"),
        # A trailing delimiter produces no extra part, so it can only be detected from the file size.
        F.expr(
            f"sum(octet_length(value) + {len(_SPLIT_DELIMITER)}) = max(file_size) AS ends_in_cut"
        ),
    )
    json_text = F.expr(
        """concat(if(place = first, '', '{'), value, if(place = last, '', '"}'))"""
    )
    members = F.try_variant_get(parse_complete(json_text), "$", "map<string, variant>")
    parsed_df = materialize(
        lookup(parts_df, broadcast_if_small(bounds_df), ["workspace"]).select(
            "workspace",
            "ends_in_cut",
            F.expr("first = last AS is_whole"),
            members.alias("members"),
        )
    )
    is_malformed = (
        "members IS NULL OR ends_in_cut OR (size(members) = 0 AND NOT is_whole)"
    )
    return parsed_df, materialize(
        parsed_df.filter(is_malformed).select("workspace").distinct()
    )


def _merge_incomplete_parts(parts_df: DataFrame) -> DataFrame:
    """Rejoin adjacent parts unless the split has balanced quotes before it and nesting depth 1."""

    def count_chars(text: Column, characters: str) -> Column:
        return F.length(text) - F.length(F.translate(text, characters, ""))

    def with_running_totals(df: DataFrame, **aggregates: tuple[str, str]) -> DataFrame:
        return with_running_aggregates(df, ["workspace"], ["place"], **aggregates)

    without_escapes = F.regexp_replace(
        F.concat("value", F.lit(_SPLIT_DELIMITER)), r"(?s)\\.", ""
    )
    parts_df = with_running_totals(
        parts_df.withColumn("quotes", count_chars(without_escapes, '"')),
        opened=("sum", "quotes"),
    )
    requoted = F.concat(F.expr("""if(opened % 2 = 1, '"', '')"""), without_escapes)
    without_strings = F.regexp_replace(requoted, '"[^"]*+"?', "")
    parts_df = parts_df.withColumn(
        "nesting",
        count_chars(without_strings, "{[") - count_chars(without_strings, "]}"),
    )
    is_member_end = "int((opened + quotes) % 2 = 0 AND depth + nesting = 1)"
    parts_df = with_running_totals(
        with_running_totals(parts_df, depth=("sum", "nesting")),
        member=("sum", is_member_end),
    )
    return parts_df.groupBy("workspace", "file_size", "member").agg(
        F.expr("min(place) AS place"),
        F.array_join(
            F.expr("sort_array(collect_list(struct(place, value))).value"),
            _SPLIT_DELIMITER,
        ).alias("value"),
    )


def parse_neighbor_lists(lists_df: DataFrame) -> ImportResult:
    """Split published lists into ``workspace, doc_id, neighbor_id, score, rank``."""
    entries_df = lists_df.selectExpr(
        "workspace",
        "doc_id",
        "posexplode(split(nullif(neighbors, ''), ',')) AS (place, found)",
    )
    is_valid = F.col("found").rlike(_ENTRY_PATTERN)
    edges_df = entries_df.filter(is_valid).select(
        "workspace",
        "doc_id",
        F.regexp_extract("found", _ENTRY_PATTERN, 1).alias("neighbor_id"),
        F.expr("double(right(found, 6)) AS score"),
        F.expr("place + 1 AS rank"),
    )
    rejected_df = entries_df.filter(~is_valid).selectExpr(
        "workspace", "doc_id", "'malformed_entry' AS problem", "found"
    )
    return ImportResult(edges_df, rejected_df)
