"""Change history queries over a full dataset."""

from pyspark.sql import DataFrame, SparkSession

from metrogauge.history import identity, replay, revisions, versions
from metrogauge.metrics.metros import deduplicate_metros
from metrogauge.metrics.study import Study
from metrogauge.sources.dataset import Dataset
from metrogauge.sources.metro_list import parse_metro_list


def permit_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval of each corrected monthly permit total."""
    return versions.build_version_history(Dataset(spark, data_dir)["staged_permits"])


def permits_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual permit totals as of each past request's timestamp."""
    dataset = Dataset(spark, data_dir)
    return versions.permits_as_of(
        dataset["run_requests"],
        dataset["metros"],
        dataset["permit_rows"],
        dataset["staged_permits"],
    )


def request_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's missing key count and rebuild cost against a shared annual store."""
    dataset = Dataset(spark, data_dir)
    return replay.replay_requests(dataset["run_requests"], dataset["metros"])


def wage_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wage series that new downloads revise, add or withdraw in previously loaded quarters."""
    dataset = Dataset(spark, data_dir)
    return revisions.wage_revisions(dataset["wage_rows"], dataset["wage_files"])


def metro_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between the current and next versions of the metro list."""
    dataset = Dataset(spark, data_dir)
    return revisions.metro_list_changes(
        dataset["metros"],
        deduplicate_metros(parse_metro_list(dataset["metro_list_lines"])),
    )


def metro_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each code's name and combined statistical area (CSA) were unchanged."""
    return identity.build_name_history(Dataset(spark, data_dir)["permit_rows"])


def metro_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the codes that identify the same area across any sequence of code and name changes."""
    dataset = Dataset(spark, data_dir)
    return identity.build_identity_groups(dataset["permit_rows"], dataset["metros"])


def stitched_annual_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual permits, backfilling the spurious zero years of recoded metros from their alias codes."""
    dataset = Dataset(spark, data_dir)
    return identity.backfill_recoded_permits(
        Study(dataset["metros"]), dataset["permit_rows"]
    )
