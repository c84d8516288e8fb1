"""Old shot tables kept as CSV text: parse them into typed rows, set bad lines aside.

Each stored export is one CSV file with its own header. Headers differ in case,
spacing and column order, so every value is looked up by its column's name. Lines
are split and parsed with built-in functions, and only lines are shuffled or kept,
never whole files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One field behind its comma: in double quotes, where "" means one quote, or plain.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|)'
TEXTS = ("period_time", "home_team", "away_team", "team_shot", "shooter", "goalie", "shot_type", "strength")
WHOLE_NUMBERS = {"season": "int", "period": "int", "game_id": "bigint", "home_goal": "int", "away_goal": "int"}
COLUMNS = (
    *("file_name", "line_no", "season", "game_time", "period", "period_time", "game_id", "home_team", "away_team", "is_goal"),
    *("team_shot", "x_shot", "y_shot", "shooter", "goalie", "shot_type", "empty_net", "strength", "home_goal", "away_goal"),
)
_COORDINATES = r"^\s*\[([^,\[\]]*),([^,\[\]]*)\]\s*$"
_ISO_TIME = r"^\s*\d{4}-\d\d-\d\d[T ]\d\d:\d\d"


def latest_exports(exports: DataFrame) -> DataFrame:
    """The newest export of each file; of several at one time, the one with the highest id."""
    newest = exports.groupBy("file_name").agg(F.max(F.struct("exported_at", "export_id")).alias("newest"))
    return exports.join(newest.select(F.col("newest.export_id").alias("export_id")), "export_id", "left_semi")


def _fields(line: Column) -> Column:
    """The line's fields as text, or null if quotes are left open or text follows a closing quote."""
    behind_comma = F.concat(F.lit(","), line)
    whole = F.array_join(F.regexp_extract_all(behind_comma, F.lit(FIELD), F.lit(0)), "") == behind_comma
    unquoted = lambda field: F.when(field.startswith('"'), F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))).otherwise(field)
    return F.when(whole, F.transform(F.regexp_extract_all(behind_comma, F.lit(FIELD), F.lit(1)), unquoted))


def _once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind a one-row explode, so that later uses don't compute them again."""
    made = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", F.explode(F.array(made)).alias("_made")).select("*", "_made.*").drop("_made")


def export_lines(exports: DataFrame) -> DataFrame:
    """Data lines of the exports: file_name, line_no (from 1, blank lines not counted), line, header, fields."""
    text = F.regexp_replace("content", "^\ufeff", "")
    lines = F.filter(F.split(text, "\r?\n"), lambda line: F.trim(line) != "")
    files = _once(exports.select("file_name", "content"), lines=lines).drop("content")
    names = F.transform(_fields(F.get("lines", F.lit(0))), lambda name: F.replace(F.lower(F.trim(name)), F.lit(" "), F.lit("_")))
    files = _once(files, header=names)
    rows = files.select("file_name", "header", F.posexplode("lines").alias("line_no", "line")).where("line_no > 0")
    return _once(rows, fields=_fields(F.col("line")))


def typed_lines(lines: DataFrame) -> DataFrame:
    """Typed columns of every data line, and ``is_bad``: its fields don't fit the header or their types."""

    def given(name: str) -> Column:
        """The text under a header name; null if it is empty or the column is absent."""
        value = F.get("fields", (F.array_position("header", name) - 1).cast("int"))
        return F.when(F.array_contains("header", name) & (value != ""), value)

    values = {name: given(name) for name in (*TEXTS, *WHOLE_NUMBERS, "game_time", "goal", "empty_net", "coordinates")}
    rows = _once(lines, given=F.struct(*(value.alias(name) for name, value in values.items())))
    has_zone = F.col("given.game_time").rlike(r"(Z|[+-]\d\d:?\d\d)\s*$")
    time = F.when(has_zone, F.col("given.game_time")).otherwise(F.concat("given.game_time", F.lit("Z")))
    part = lambda i: F.nullif(F.trim(F.regexp_extract("given.coordinates", _COORDINATES, i)), F.lit(""))
    typed = {name: F.col(f"given.{name}").try_cast(kind) for name, kind in WHOLE_NUMBERS.items()}
    typed |= {
        "game_time": F.when(F.col("given.game_time").rlike(_ISO_TIME), time.try_cast("timestamp")),
        "is_goal": F.col("given.goal").try_cast("boolean"),
        "empty_net": F.col("given.empty_net").try_cast("boolean"),
        "x_shot": part(1).try_cast("double"),
        "y_shot": part(2).try_cast("double"),
    }
    source = {name: F.col(f"given.{'goal' if name == 'is_goal' else name}") for name in typed if name not in ("x_shot", "y_shot")}
    source |= {"x_shot": part(1), "y_shot": part(2)}
    rows = rows.select("file_name", "line_no", "line", "header", "fields", "given", *(value.alias(name) for name, value in typed.items()), *(F.col(f"given.{name}") for name in TEXTS), *(value.isNotNull().alias(f"has_{name}") for name, value in source.items()))
    bad = F.coalesce(F.size("fields") != F.size("header"), F.lit(True)) | F.coalesce(~F.col("given.coordinates").rlike(_COORDINATES), F.lit(False))
    for name in typed:
        bad |= F.col(f"has_{name}") & F.col(name).isNull()
    return rows.select(*COLUMNS, "line", bad.alias("is_bad"))
