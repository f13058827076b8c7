"""Convert local timestamps to UTC using a per-row time zone."""

from pyspark.sql import SparkSession

# IANA aliases missing from Java's available zone IDs, mapped to their canonical zones.
_UNLISTED_ZONES = {
    "EST": "America/Panama",
    "GMT+0": "Etc/GMT",
    "GMT-0": "Etc/GMT",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
}


def _get_jvm_zone_ids(spark: SparkSession) -> list[str]:
    """Return the IANA zone IDs supported by the JVM that performs the conversion."""
    java = spark._jvm.java
    zone_ids = java.time.ZoneId.getAvailableZoneIds().toString().strip("[]").split(", ")
    return sorted(zone_id for zone_id in zone_ids if not zone_id.startswith("SystemV/"))


def to_utc(spark: SparkSession, local_ts: str, zone: str) -> str:
    """Convert a local timestamp in an IANA zone (matched exactly) to UTC; null if the zone is null or unknown.

    Times in a DST gap or overlap use the offset before the transition. Zone IDs are validated first because Spark
    fails the whole job on a single unknown zone, and also accepts offsets and abbreviations as zones.
    """
    zone_ids = ", ".join(f"'{zone_id}'" for zone_id in _get_jvm_zone_ids(spark))
    alias_cases = " ".join(
        f"WHEN {zone} = '{alias}' THEN '{target}'"
        for alias, target in _UNLISTED_ZONES.items()
    )
    return f"convert_timezone(CASE WHEN {zone} IN ({zone_ids}) THEN {zone} {alias_cases} END, 'UTC', {local_ts})"
