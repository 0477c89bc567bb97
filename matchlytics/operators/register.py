"""CSV validation, upserts and score initialization for the player register."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.operators.keyed import first_per_key
from matchlytics.operators.versions import get_registered_players
from matchlytics.sources.schemas import PLAYER_ATTRIBUTES, PLAYER_FIELDS, STRING

INITIAL_SCORE = 0

# Matches one CSV field and its trailing comma: either quoted, with inner quotes doubled, or unquoted.
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),'
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def parse_register_csv(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into register columns, skipping each file's header.

    ``player_id`` is null for lines with an unclosed quote, a field count other than nine or no integer
    id. Lines are split with a regex because Spark's CSV reader would silently repair the first two cases.
    """
    headers = (
        lines.groupBy("file_name")
        .agg(F.expr("min(line_no) AS line_no"))
        .select("line_no")
    )
    terminated_line = F.concat("line_text", F.lit(","))
    is_well_formed = terminated_line.rlike(
        rf"\A(?:{_CSV_FIELD_PATTERN}){{{len(PLAYER_FIELDS)}}}\z"
    )
    unquoted = """IF(startswith(raw, '"'), replace(substring(raw, 2, length(raw) - 2), '""', '"'), raw)"""
    columns = {}
    for index, field in enumerate(PLAYER_FIELDS):
        text = f"get(fields, {index})"
        number = f"IF({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS {field.column_type.simpleString()}), NULL)"
        columns[field.column] = F.expr(
            f"nullif({text}, '')" if field.column_type == STRING else number
        )
    return (
        lines.join(headers, "line_no", "left_anti")
        .withColumn(
            "fields",
            F.when(
                is_well_formed,
                F.regexp_extract_all(terminated_line, F.lit(_CSV_FIELD_PATTERN)),
            ),
        )
        .withColumn("fields", F.expr(f"transform(fields, raw -> {unquoted})"))
        .withColumns(columns)
        .drop("fields")
    )


def get_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid player rows with their line numbers. Duplicate ids are retained."""
    return parsed.filter("player_id IS NOT NULL").select(
        "line_no", "player_id", *PLAYER_ATTRIBUTES
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the CSV lines that failed validation."""
    return parsed.filter("player_id IS NULL").select(
        "line_no", "file_name", "line_text"
    )


def seed_player_scores(
    players: DataFrame, initial_score: int = INITIAL_SCORE
) -> DataFrame:
    """Return one row per player id with a constant initial ``score``."""
    return get_registered_players(players).withColumn("score", F.lit(initial_score))


def merge_register(register: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the last line for each player id into the register and add each player's merge ``status``."""
    attributes = F.struct(*PLAYER_ATTRIBUTES)
    existing = register.select("player_id", attributes.alias("stored"))
    incoming = first_per_key(updates, ["player_id"], [F.desc("line_no")]).select(
        "player_id", attributes.alias("sent")
    )
    status = """CASE WHEN stored IS NULL THEN 'inserted' WHEN sent IS NULL THEN 'kept'
                     WHEN sent = stored THEN 'unchanged' ELSE 'updated' END AS status"""
    merged = existing.join(incoming, "player_id", "full").selectExpr(
        "player_id", "coalesce(sent, stored) AS now", status
    )
    return merged.select("player_id", "now.*", "status")
