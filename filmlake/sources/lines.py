"""Parsing landed feed lines (one row per physical line) into typed records.

Every line is classified once, with built-in string functions only, into a header,
a blank line, a parsed record or a quarantined line with its reason. Parsed rows,
the quarantine, per-file reports and previews are all views of that one pass, so
"parsed + quarantined = non-blank data lines" holds by construction.

Line rules: line 1 of each file is its header; one trailing carriage return is
removed; a line then empty is blank; fields are split on tab (quotes are ordinary
characters unless quoted reading is asked for); each field is trimmed of spaces and
tabs, and an empty field or ``\\N`` is NULL. A line is well-formed when it has
exactly the declared number of fields and every numeric field parses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared columns of each landed feed, in file order, with their types.
FEED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "name.basics": [("nconst", "string"), ("primaryName", "string"), ("birthYear", "int"),
                    ("deathYear", "int"), ("primaryProfession", "string"),
                    ("knownForTitles", "string")],
    "title.basics": [("tconst", "string"), ("titleType", "string"), ("primaryTitle", "string"),
                     ("originalTitle", "string"), ("isAdult", "int"), ("startYear", "int"),
                     ("endYear", "int"), ("runtimeMinutes", "int"), ("genres", "string")],
    "title.ratings": [("tconst", "string"), ("averageRating", "double"), ("numVotes", "int")],
}

WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
PLAIN_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
BYTE_ORDER_MARK = "\ufeff"

# One field of a quoted line: a closed quoted field (leading spaces allowed, closed by
# a quote followed by tab or end of line), else an unclosed one taking the rest of
# the line, else plain text up to the next tab. Each match starts at a field boundary.
QUOTED_FIELD = r'(?:^|(?<=\t))(?: *"[\s\S]*?"(?=\t|\z)| *"[\s\S]*|[^\t]*)'


def expected_header(feed: str) -> str:
    return "\t".join(name for name, _ in FEED_COLUMNS[feed])


def strip_cr(line: Column) -> Column:
    """Remove exactly one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def _null_marker(v: Column) -> Column:
    return F.when((v == "") | (v == "\\N"), F.lit(None).cast("string")).otherwise(v)


def clean_field(raw: Column) -> Column:
    """Trim spaces and tabs; an empty field or ``\\N`` becomes NULL."""
    return _null_marker(F.btrim(raw, F.lit(" \t")))


def unquote_field(raw: Column) -> Column:
    """Value of one field of a quoted line (see :data:`QUOTED_FIELD`).

    A closed quoted field gives the text between its quotes, untrimmed; an unclosed
    one gives the rest of the line after its opening quote; other fields are cleaned
    as in unquoted reading.
    """
    lead = F.ltrim(raw)
    is_quoted = F.startswith(lead, F.lit('"'))
    closed = is_quoted & (F.length(lead) >= 2) & F.endswith(lead, F.lit('"'))
    after_open = F.substring(lead, 2, 1 << 30)
    return (F.when(closed, F.regexp_replace(after_open, r'"\z', ""))
             .when(is_quoted, after_open)
             .otherwise(clean_field(raw)))


def split_fields(body: Column, quoted: bool = False) -> Column:
    """Array of raw field texts of a line body."""
    if not quoted:
        return F.split(body, "\t", -1)
    return F.regexp_extract_all(body, F.lit(QUOTED_FIELD), 0)


def classify(lines: DataFrame, feed: str, quoted: bool = False) -> DataFrame:
    """Classify every line of one feed.

    Returns line_id, feed, file_name, line_no, line, ``kind`` ('header', 'blank',
    'parsed' or 'quarantined'), ``reason`` ('field_count' or 'bad_number' for
    quarantined lines) and the declared columns, typed (NULL unless parsed).
    """
    cols = FEED_COLUMNS[feed]
    src = lines.where(F.col("feed") == feed)
    body = strip_cr(F.col("line"))
    f = src.select("line_id", "feed", "file_name", "line_no", "line",
                   body.alias("_body"), split_fields(body, quoted).alias("_fields"))
    values = F.transform("_fields", unquote_field if quoted else clean_field)
    f = f.withColumn("_v", values)

    checks = []
    typed = []
    for i, (name, typ) in enumerate(cols):
        v = F.col("_v")[i]
        if typ == "int":
            ok = v.isNull() | (v.rlike(WHOLE_NUMBER) & v.try_cast("int").isNotNull())
            typed.append((name, v.try_cast("int")))
        elif typ == "double":
            ok = v.isNull() | v.rlike(PLAIN_DECIMAL)
            typed.append((name, v.try_cast("double")))
        else:
            ok = F.lit(True)
            typed.append((name, v))
        checks.append(ok)
    numbers_ok = F.lit(True)
    for c in checks:
        numbers_ok = numbers_ok & c
    count_ok = F.size("_fields") == len(cols)
    kind = (F.when(F.col("line_no") == 1, "header")
             .when(F.col("_body") == "", "blank")
             .when(count_ok & numbers_ok, "parsed")
             .otherwise("quarantined"))
    reason = (F.when(kind != "quarantined", F.lit(None).cast("string"))
               .when(~count_ok, "field_count").otherwise("bad_number"))
    parsed = kind == "parsed"
    return f.select("line_id", "feed", "file_name", "line_no", "line",
                    kind.alias("kind"), reason.alias("reason"),
                    *[F.when(parsed, c).alias(name) for name, c in typed])


def parsed_records(classified: DataFrame, feed: str) -> DataFrame:
    """Well-formed records: file_name, line_no and the declared columns."""
    names = [n for n, _ in FEED_COLUMNS[feed]]
    return classified.where(F.col("kind") == "parsed").select("file_name", "line_no", *names)


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") == "quarantined").select(
        "line_id", "feed", "file_name", "line_no", "line", "reason")


def file_report(classified: DataFrame, feed: str) -> DataFrame:
    """Per file: lines, blank, parsed, quarantined and whether its header is the declared one."""
    header = F.regexp_replace(F.col("line"), "^" + BYTE_ORDER_MARK, "")
    return classified.groupBy("feed", "file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == "blank").alias("blank"),
        F.count_if(F.col("kind") == "parsed").alias("parsed"),
        F.count_if(F.col("kind") == "quarantined").alias("quarantined"),
        F.coalesce(F.max(F.when(F.col("kind") == "header", header == expected_header(feed))),
                   F.lit(False)).alias("header_ok"))


def infer_types(lines: DataFrame, feed: str) -> DataFrame:
    """Column types the data of one feed implies, with names from its header.

    Every data field is tested once against whole-number and decimal patterns; the
    per-column verdict is a handful of counts, so the pass is a single aggregation.
    """
    src = lines.where(F.col("feed") == feed)
    body = strip_cr(F.col("line"))
    header = (src.where(F.col("line_no") == 1)
              .groupBy("feed").agg(F.min_by("line", "file_name").alias("_h"))
              .select(F.posexplode(F.split(F.regexp_replace("_h", "^" + BYTE_ORDER_MARK, ""), "\t", -1))
                      .alias("_pos", "column"))
              .select((F.col("_pos") + 1).cast("int").alias("position"),
                      F.regexp_replace("column", r"\r\z", "").alias("column")))
    data = (src.where(F.col("line_no") > 1).select(body.alias("_b")).where(F.col("_b") != "")
            .select(F.posexplode(F.split("_b", "\t", -1)).alias("_pos", "_raw"))
            .select((F.col("_pos") + 1).cast("int").alias("position"), clean_field(F.col("_raw")).alias("v")))
    v = F.col("v")
    stats = data.groupBy("position").agg(
        F.count(v).alias("_n"),
        F.count_if(v.isNotNull() & ~(v.rlike(WHOLE_NUMBER) & v.try_cast("int").isNotNull())).alias("_not_int"),
        F.count_if(v.isNotNull() & ~(v.rlike(WHOLE_NUMBER) & v.try_cast("bigint").isNotNull())).alias("_not_long"),
        F.count_if(v.isNotNull() & ~v.rlike(PLAIN_DECIMAL)).alias("_not_dec"))
    j = header.join(stats, "position", "left")
    typ = (F.when(F.coalesce(F.col("_n"), F.lit(0)) == 0, "STRING")
            .when(F.col("_not_int") == 0, "INT")
            .when(F.col("_not_long") == 0, "BIGINT")
            .when(F.col("_not_dec") == 0, "DOUBLE")
            .otherwise("STRING"))
    return j.select(F.lit(feed).alias("feed"), "position", "column", typ.alias("type"))
