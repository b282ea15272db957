"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

_FIXTURE_FIELDS = "match_date string, home_team string, away_team string"
_SCORE_FIELDS = "fthg int, ftag int, ftr string"
_COMPETITION_SEASON_FIELDS = "competition string, season string"
_SEASON_LINE_SCHEMA = f"line_id bigint, {_FIXTURE_FIELDS}, {_SCORE_FIELDS}, {_COMPETITION_SEASON_FIELDS}, source_file string, remarks string"

SCHEMAS = {
    "match_history": (
        f"line_id bigint, {_FIXTURE_FIELDS}, {_SCORE_FIELDS}, {_COMPETITION_SEASON_FIELDS}, "
        "odds_h double, odds_d double, odds_a double, remarks string"
    ),
    "train_matches": _SEASON_LINE_SCHEMA,
    "validation_matches": _SEASON_LINE_SCHEMA,
    "fixtures": f"line_id bigint, {_FIXTURE_FIELDS}, {_COMPETITION_SEASON_FIELDS}",
    "season_files": "file_id bigint, folder string, file_name string, csv_text string",
    "result_feed": (
        "message_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz, kind string, "
        f"{_FIXTURE_FIELDS}, {_COMPETITION_SEASON_FIELDS}, {_SCORE_FIELDS}"
    ),
    "forecast_log": (
        "forecast_id bigint, issued_at timestamp_ntz, model_name string, match_day date, "
        "home_team string, away_team string, prob_h double, prob_d double, prob_a double"
    ),
    "model_teams": "team string, team_code bigint",
    "model_trees": (
        "tree_id bigint, round_no int, class_code int, nodes array<struct<feature int, "
        "threshold double, if_less int, if_not_less int, if_null int, leaf double>>"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table. The explicit schema avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables."""
    return [read_table(spark, data_dir, name) for name in names]


def file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Return a stream reader for files of any age. By default Spark skips those over a week old."""
    return spark.readStream.schema(schema).option("maxFileAge", "36500d")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read one input table as a stream of its existing and newly added files."""
    reader = file_stream_reader(spark, SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source requires a directory or a glob; a glob also supports single-file tables.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
