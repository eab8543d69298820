"""Parse delivered CSV purchase files, held as text lines, into typed purchase rows.

Input rows are ``(file_name, line_no, line)`` with line 1 the header.  Columns bind by
header name, so files with reordered or extra columns parse alike.  Fields split on
commas; a field in double quotes may hold commas, with a doubled quote for a quote.
Lines that cannot be read (wrong field count, malformed quoting, a value that fails
its type) go to a quarantine frame with a reason instead of failing the job.

All parsing is built-in regular-expression and array functions, so it runs in the JVM;
the header and the file choice come from small per-file and per-folder tables joined by
broadcast, so lines are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.schemas import LANDED_PURCHASES
from retailstar.operators.joins import small_side
from retailstar.sources.files import qualifies, split_path
from retailstar.sources.tables import NULL_TOKENS

# One CSV field: a quoted field (doubled quotes inside), an unquoted field that does not
# start with a quote, or nothing.  Possessive repeats never go back, so the length of a field
# or line does not deepen the matcher's stack.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|'
LINE_PATTERN = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+$"
# Each match consumes its leading comma, so the line is prefixed with one.
FIELD_PATTERN = rf",({_FIELD})"

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

REQUIRED = ["t_dat", "customer_id", "article_id", "price", "sales_channel_id"]

QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def _fields(text):
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"'), F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'))
        .otherwise(f))


def choose_files(lines: DataFrame, keyword: str = "transactions", earlier: DataFrame | None = None) -> DataFrame:
    """``file_name`` of each folder's purchase file: the one in ``earlier`` (chosen before), else
    the first by name that qualifies."""
    def tagged(files: DataFrame, turn: int, ok) -> DataFrame:
        folder, base = split_path(F.col("file_name"))
        return files.where(ok(base)).select(folder.alias("folder"), F.struct(F.lit(turn).alias("turn"), "file_name").alias("file"))

    files = tagged(lines, 1, lambda base: qualifies(base, keyword))
    if earlier is not None:
        files = files.unionByName(tagged(earlier, 0, lambda _: F.lit(True)))
    return files.groupBy("folder").agg(F.min("file").alias("file")).select("file.file_name")


def parse_lines(lines: DataFrame, keyword: str = "transactions", null_tokens: list[str] | None = None,
                cached: list | None = None, earlier: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse the chosen files among ``lines``.

    Returns ``(good, quarantine)``: typed purchase rows keyed by (file_name, line_no),
    and unreadable lines with a reason.  Header lines, empty lines and lines of files
    that are not chosen for ``keyword`` appear in neither.  The two small tables cached
    for broadcast are appended to ``cached`` when given, for the caller to release once
    the results are written.  ``earlier`` names files chosen before, which keep their place.
    """
    tokens = NULL_TOKENS if null_tokens is None else null_tokens
    # Two small tables instead of windows over the lines: the chosen file of each folder
    # and the header of each chosen file.  Both are broadcast after a size check, so the
    # lines themselves are never shuffled, however large one folder or file is.
    chosen_files = choose_files(lines, keyword, earlier)
    chosen = small_side(chosen_files)
    text = F.regexp_replace(F.col("line"), r"\r$", "")
    # Each line is split once, below the header join; expressions above the join read the
    # resulting array instead of re-running the split for every field.
    picked = (lines.join(chosen, "file_name", "left_semi").withColumn("text", text)
              .withColumn("fields", _fields(F.col("text")))
              .withColumn("well_formed", F.col("text").rlike(LINE_PATTERN)))
    header_rows = picked.where(F.col("line_no") == 1).select("file_name", F.col("fields").alias("header_fields"))
    headers = small_side(header_rows)
    if cached is not None:
        cached.extend([chosen_files, header_rows])
    staged = (picked.where((F.col("line_no") > 1) & (F.col("text") != ""))
              .join(headers, "file_name", "left")
              .select("file_name", "line_no", "line", "well_formed",
                      F.col("header_fields").isNull().alias("no_header"), "header_fields", "fields"))

    def field(name):
        pos = F.array_position(F.col("header_fields"), name)
        # A line may have fewer fields than its header; the field count check reports it.
        value = F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))
        return F.when(value.isin(tokens), F.lit(None).cast("string")).otherwise(value)

    values = {name: field(name) for name in REQUIRED}
    missing_cols = F.exists(F.array(*[F.lit(n) for n in REQUIRED]),
                            lambda n: F.array_position(F.col("header_fields"), n) == 0)
    bad_date = values["t_dat"].isNotNull() & (
        ~values["t_dat"].rlike(DATE_PATTERN) | F.try_to_date(values["t_dat"], "yyyy-MM-dd").isNull())
    bad_article = values["article_id"].isNotNull() & (
        ~values["article_id"].rlike(INTEGER_PATTERN) | values["article_id"].try_cast("long").isNull())
    bad_price = values["price"].isNotNull() & (
        ~values["price"].rlike(DECIMAL_PATTERN) | values["price"].try_cast("double").isNull())
    bad_channel = values["sales_channel_id"].isNotNull() & (
        ~values["sales_channel_id"].rlike(INTEGER_PATTERN) | values["sales_channel_id"].try_cast("int").isNull())

    reason = (F.when(F.col("no_header"), F.lit("missing_header"))
              .when(missing_cols, F.lit("missing_column"))
              .when(~F.col("well_formed"), F.lit("malformed_quotes"))
              .when(F.size("fields") != F.size("header_fields"), F.lit("field_count"))
              .when(bad_date, F.lit("bad_date"))
              .when(bad_article, F.lit("bad_article_id"))
              .when(bad_price, F.lit("bad_price"))
              .when(bad_channel, F.lit("bad_channel")))

    checked = staged.select(
        "file_name", "line_no", "line", reason.alias("reason"),
        F.try_to_date(values["t_dat"], "yyyy-MM-dd").alias("t_dat"),
        values["customer_id"].alias("customer_id"),
        values["article_id"].try_cast("long").alias("article_id"),
        values["price"].try_cast("double").alias("price"),
        values["sales_channel_id"].try_cast("int").alias("sales_channel_id"))

    good = checked.where(F.col("reason").isNull()).select(*[f.name for f in LANDED_PURCHASES.fields])
    quarantine = checked.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return good, quarantine
