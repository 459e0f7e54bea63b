"""Input tables for an analysis, stored as Parquet in a single folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from metrogauge.functions.prices import PriceIndex

SCHEMAS = {
    "metros": "code bigint, area string, title string",
    "metro_list_lines": "line_no bigint, line_text string",
    "price_index": "data_year bigint, cpi double",
    "wage_rows": """
        cbsa_code bigint, data_year bigint, data_quarter bigint, row_no bigint, own_code bigint,
        industry_code string, agglvl_code bigint, disclosure_code string, qtrly_estabs bigint,
        month1_emplvl bigint, month2_emplvl bigint, month3_emplvl bigint, total_qtrly_wages bigint,
        avg_wkly_wage bigint, fetched_at timestamp_ntz""",
    "wage_files": "file_name string, landed_at timestamp_ntz, csv_text string",
    "permit_rows": """
        data_year bigint, data_month bigint, row_no bigint, csa bigint, cbsa bigint, metro_name string,
        total_units bigint, units_1 bigint, units_2 bigint, units_3_4 bigint, units_5_plus bigint,
        structures_5_plus bigint, coverage_pct double, fetched_at timestamp_ntz""",
    "permit_report_lines": "file_path string, line_no bigint, line_text string",
    "permit_sheet_rows": "file_path string, row_no bigint, cells array<string>",
    "permit_files": "file_path string, csv_text string",
    "staged_permits": """
        stage_id bigint, batch_no bigint, staged_at timestamp_ntz, area string, code bigint,
        data_year bigint, data_quarter bigint, data_month bigint, total_permits bigint""",
    "run_requests": """
        request_id bigint, requested_at timestamp_ntz, code_list array<bigint>, year_list array<bigint>""",
}

# Standardize period column names to year, quarter and month so tables, files and the lake are interchangeable.
PERIOD_NAMES = {"data_year": "year", "data_quarter": "quarter", "data_month": "month"}

# Upstream publishers control these schemas. Infer them from the files so that a
# missing column is reported instead of being read as nulls.
_PUBLISHED_LAYOUTS = ("wage_rows", "permit_rows")


@dataclass(frozen=True)
class Dataset:
    """A folder that stores each table in ``SCHEMAS`` as a file or subfolder named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        reader = (
            self.spark.read
            if name in _PUBLISHED_LAYOUTS
            else self.spark.read.schema(SCHEMAS[name])
        )
        return reader.parquet(self.path(name)).withColumnsRenamed(PERIOD_NAMES)

    def prices(self) -> PriceIndex:
        return PriceIndex.from_table(self["price_index"])
