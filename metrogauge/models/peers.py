"""Find peer metros with a similar private-sector industry mix."""

from pyspark.sql import DataFrame

from metrogauge.analytics.industries import compute_series_totals
from metrogauge.operators.neighbours import find_nearest_neighbours
from metrogauge.operators.skew import skew_aware_semi_join
from metrogauge.sources.wage_files import PRIVATE_OWNERSHIP, SECTOR_LEVEL


def peer_metros(
    metros: DataFrame, wage_rows: DataFrame, year: int, num_peers: int = 5
) -> DataFrame:
    """Return each metro's ``num_peers`` nearest neighbours by sector distribution of private wages in ``year``."""
    sectors_df = wage_rows.filter(
        f"year = {year:d} AND agglvl_code = {SECTOR_LEVEL} AND own_code = {PRIVATE_OWNERSHIP}"
    )
    matched_df = skew_aware_semi_join(
        sectors_df, metros.selectExpr("code AS cbsa_code"), ["row_no"]
    )
    weights_df = compute_series_totals(matched_df).selectExpr(
        "cbsa_code AS id", "industry_code AS term", "total_wages AS weight"
    )
    return find_nearest_neighbours(
        weights_df.filter("weight > 0"), num_peers
    ).selectExpr(
        "id AS code",
        "bigint(rank) AS peer_rank",
        "neighbour AS peer_code",
        "similarity",
    )
