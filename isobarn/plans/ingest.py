"""Jobs that stage API responses and ingest staged files into the landing table."""

from pyspark.sql import DataFrame, SparkSession

from isobarn.functions.json import as_number, as_string, variant_at, variant_type
from isobarn.operators.bodies import decompress_bodies
from isobarn.operators.replies import get_call_status
from isobarn.operators.uploads import (
    as_uploads,
    attach_bodies,
    get_earliest_uploads,
    get_latest_uploads,
)
from isobarn.sources.changes import Changes, read_input_changes
from isobarn.sources.tables import Tables, read_table, table_path
from isobarn.warehouse import Warehouse


def land_api_responses(
    spark: SparkSession, data: Tables, warehouse: str | None = None
) -> DataFrame:
    """Store API responses as one JSON file per place and forecast date, and return the resulting file listing.

    Any valid JSON response is stored, and the latest call for a file overwrites earlier ones. Malformed responses
    leave an existing file unchanged. The status of every call is recorded in the producer's log.
    """
    producer = Warehouse(spark, warehouse).producer
    producer.land(read_table(spark, data, "api_responses"))
    fetch_time_sql = "from_json(body, 'location STRUCT<localtime: VARIANT>').location.localtime AS fetched"
    return (
        producer.files()
        .selectExpr("*", fetch_time_sql)
        .selectExpr("* EXCEPT (fetched)", f"{as_string('fetched')} AS local_time")
    )


def producer_call_status(spark: SparkSession, data: Tables) -> DataFrame:
    """Return the producer status of each API call, flagging successful calls that stored a non-forecast payload.

    A call gets status 200 if its body is valid JSON, regardless of the HTTP status, and 500 otherwise.
    """
    return get_call_status(read_table(spark, data, "api_responses")).drop(
        "called_ts", "filename"
    )


def ingest_stage_files(
    spark: SparkSession, data: Tables, warehouse: str | None = None
) -> DataFrame:
    """Load the first upload of each staged filename into the landing table, and return that table.

    A malformed record rejects the entire file, and the reason is recorded. Later uploads of the same filename are
    ignored. `ingest_folder` does the same for a folder of files.
    """
    landing = Warehouse(spark, warehouse).landing
    landing.ingest_first_uploads(
        as_uploads(read_table(spark, data, "stage_files", spread=True))
    )
    return _select_landing_columns(landing.documents(), "put_id")


def ingest_folder(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Load the plain or compressed JSON files under `folder` into the landing table, and return that table.

    Files are identified by their path relative to `folder`. Previously attempted files are not read again.
    """
    landing = Warehouse(spark, warehouse).landing
    landing.ingest_folder(folder)
    return landing.documents().select(
        "filename", "doc_no", "src_json", "local_time", "created_ts"
    )


def ingest_compressed_files(
    spark: SparkSession, data: Tables, warehouse: str | None = None
) -> DataFrame:
    """Load archived uploads in mixed compression formats into the landing table, and return that table.

    Behaves like `ingest_stage_files`, but also rejects corrupt or non-UTF-8 archives. Only the first upload of each
    unprocessed filename is decompressed.
    """
    landing = Warehouse(spark, warehouse).landing
    uploads_df = as_uploads(
        read_table(spark, data, "stage_archives", spread=True), "archive_id"
    )
    landing.ingest(
        Changes(get_earliest_uploads(uploads_df)),
        lambda pending_df: decompress_bodies(attach_bodies(pending_df, uploads_df)),
    )
    return _select_landing_columns(landing.documents(), "archive_id")


def backfill_stage_files(
    spark: SparkSession, data: Tables, warehouse: str | None = None
) -> DataFrame:
    """Backfill staged files whose filenames are in neither the landing change feed nor its retry queue.

    Unlike regular ingestion, a backfill reads the current state of the stage: the latest upload of each filename. It
    therefore also loads rejected files that have since been corrected. Returns all backfilled documents.
    """
    known_files_df = read_table(spark, data, "forecast_landing").select("filename")
    known_files_df = known_files_df.union(
        read_table(spark, data, "landing_parked").select("filename")
    ).distinct()
    uploads_df = as_uploads(read_table(spark, data, "stage_files", spread=True))
    missing_uploads_df = get_latest_uploads(uploads_df).join(
        known_files_df, "filename", "left_anti"
    )
    landing = Warehouse(spark, warehouse).landing
    landing.backfill(
        missing_uploads_df, lambda pending_df: attach_bodies(pending_df, uploads_df)
    )
    return _select_landing_columns(landing.documents().filter("backfilled"), "put_id")


def convert_landing_to_variant(
    spark: SparkSession, data: str, warehouse: str | None = None
) -> DataFrame:
    """Convert documents in the landing table and its retry queue to VARIANT, and return the stored rows of both.

    Later ingests into this warehouse also store VARIANT, so flat loads and document reports can read any path without
    parsing JSON. Reruns convert only new landing files.
    """
    store = Warehouse(spark, warehouse)
    pending_changes = read_input_changes(
        data, "forecast_landing", store.landing.snapshot, spread=True, with_deletes=True
    )
    store.landing.convert(pending_changes)
    store.flat.adopt(table_path(data, "landing_parked"))
    store.flat.convert()

    tables = store.tables()
    landing_df = tables["forecast_landing"].selectExpr("'landing' AS origin", "*")
    first_temperature = variant_at(
        "src_json", "$.forecast.forecastday[0].hour[0].temp_c"
    )
    return landing_df.unionByName(
        tables["landing_parked"].selectExpr("'parked' AS origin", "*")
    ).selectExpr(
        "origin",
        "filename",
        "created_ts",
        "metadata_action",
        "coalesce(to_json(src_json), src_text) AS src_json",
        f"{variant_type('src_json')} AS root_type",
        f"{variant_type(variant_at('src_json', '$.location'))} AS location_type",
        f"{as_string(variant_at('src_json', '$.location.localtime'))} AS local_time",
        f"{as_number(first_temperature)} AS first_temp_c",
    )


def _select_landing_columns(documents: DataFrame, upload_id: str) -> DataFrame:
    return documents.selectExpr(
        "filename",
        f"upload_id AS {upload_id}",
        "doc_no",
        "src_json",
        "local_time",
        "created_ts",
    )
