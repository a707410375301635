"""CSV text of fetched file heads, parsed with built-in Spark expressions.

A head is at most a few kilobytes, so each object's parse stays inside its
own row: split into lines, split lines into fields, pivot rows into columns
and decide types with higher-order functions. Nothing is exploded or
shuffled until the final per-column rows, and no Python worker is involved.

Parsing follows the defaults of the common dataframe CSV reader: comma
separator, double-quote quoting, blank lines skipped, the first line names the columns, a set of
null spellings, and int64 / float64 / bool / object as column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Field values read as missing.
NULL_SPELLINGS = ["", "NA", "N/A", "NaN", "nan", "NULL", "null", "None", "n/a", "<NA>", "#N/A"]
# Field values read as booleans.
BOOL_SPELLINGS = ["True", "False", "true", "false", "TRUE", "FALSE"]
# Rows the schema sniffer reads after the header.
SNIFF_ROWS = 5

_FIELD_RE = r',("(?:[^"]|"")*"[^,]*|[^,]*)'
_INT_RE = r"^[+-]?[0-9]+$"
_NUM_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
_PLAIN_NUM_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def sql_list(values) -> str:
    """Values as a SQL list of string literals."""
    return ", ".join("'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'" for v in values)


def fields_sql(line: str) -> str:
    """SQL for the unquoted fields of one CSV line held in ``line``."""
    unquote = (
        "CASE WHEN f rlike '^\"(?:[^\"]|\"\")*\"' THEN concat("
        "replace(regexp_extract(f, '^\"((?:[^\"]|\"\")*)\"', 1), '\"\"', '\"'), "
        "regexp_extract(f, '^\"(?:[^\"]|\"\")*\"(.*)$', 1)) ELSE f END")
    return (f"CASE WHEN {line} = '' THEN array('') ELSE "
            f"transform(regexp_extract_all(concat(',', {line}), '{_FIELD_RE}', 1), "
            f"f -> {unquote}) END")


def is_int_sql(v: str) -> str:
    return f"({v} rlike '{_INT_RE}' AND try_cast({v} AS BIGINT) IS NOT NULL)"


def is_number_sql(v: str) -> str:
    return (f"({v} rlike '{_NUM_RE}' OR lower({v}) IN "
            f"('inf', '+inf', '-inf', 'infinity', '+infinity', '-infinity'))")


def float_text_sql(v: str) -> str:
    """Text of a numeric field read as a float, written the way the CSV reader prints floats.

    That is the shortest round-trip digits, plain between 1e-4 and 1e16
    ('72.0', '1.5', '100000000.0'), otherwise in exponent form
    ('1.2345678901234567e+19', '1e-05'), and 'inf' / '-inf', also for
    numbers beyond the range of a double.
    """
    d = f"try_cast({v} AS DOUBLE)"
    java = f"cast({d} AS STRING)"
    mantissa = f"regexp_replace(substring_index({java}, 'E', 1), '[.]0$', '')"
    exponent = f"cast(substring_index({java}, 'E', -1) AS INT)"
    sci = (f"concat({mantissa}, 'e', CASE WHEN {exponent} < 0 THEN '-' ELSE '+' END, "
           f"lpad(cast(abs({exponent}) AS STRING), 2, '0'))")

    def plain(x):
        return (f"regexp_replace(regexp_replace(cast({x} AS STRING), '0+$', ''), '[.]$', '.0')")
    exact = f"try_cast({v} AS DECIMAL(38, 18))"
    return (f"CASE WHEN {d} = double('Infinity') THEN 'inf' "
            f"WHEN {d} = double('-Infinity') THEN '-inf' "
            f"WHEN {d} = 0 THEN CASE WHEN {v} LIKE '-%' THEN '-0.0' ELSE '0.0' END "
            f"WHEN abs({d}) >= 1e16 OR abs({d}) < 1e-4 THEN {sci} "
            f"WHEN {v} rlike '{_PLAIN_NUM_RE}' AND {exact} IS NOT NULL "
            f"AND length(regexp_replace({v}, '[^0-9]', '')) <= 15 THEN {plain(exact)} "
            f"ELSE {plain(f'cast({d} AS DECIMAL(38, 18))')} END")


def parse_heads(df: DataFrame, max_rows: int | None) -> DataFrame:
    """Add ``names``, ``cells``, ``n_rows`` and ``parse_error`` to a frame of heads.

    Input columns: ``head`` (text, may be null), ``head_error`` (fetch error)
    and ``has_head`` (a fetch row exists). ``cells`` holds the read data rows
    padded to the header width with null spellings turned into nulls;
    ``max_rows`` bounds the rows read after the header (None: every complete
    row). ``parse_error`` is set when there is no head, no complete header
    line, or a read row has more fields than the header; the other columns
    are then null.
    """
    nulls = sql_list(NULL_SPELLINGS)
    read_rows = "__data" if max_rows is None else f"slice(__data, 1, {int(max_rows)})"
    out = (df
           .withColumn("__text", F.expr("regexp_replace(head, '^\\uFEFF', '')"))
           .withColumn("__parts", F.expr("split(__text, '\\n', -1)"))
           .withColumn("__lines", F.expr(
               "nullif(filter(transform(slice(__parts, 1, size(__parts) - 1), l -> regexp_replace(l, '\\r$', '')), "
               "l -> NOT l rlike '^[ \\t]*$'), array())"))
           .withColumn("__hdr", F.expr(
               f"transform(slice(__lines, 1, 1), l -> {fields_sql('l')})[0]"))
           .withColumn("__data", F.expr(
               f"transform(slice(__lines, 2, greatest(size(__lines) - 1, 0)), l -> {fields_sql('l')})"))
           .withColumn("__read", F.expr(read_rows))
           .withColumn("parse_error", F.expr(
               "CASE WHEN NOT has_head THEN 'no head fetched' "
               "WHEN head IS NULL THEN coalesce(head_error, 'head missing') "
               "WHEN __lines IS NULL THEN 'no complete header line' "
               "WHEN exists(__read, r -> size(r) > size(__hdr)) THEN 'row has more fields than header' "
               "END"))
           .withColumn("__named", F.expr(
               "transform(__hdr, (n, i) -> CASE WHEN n = '' THEN concat('Unnamed: ', i) ELSE n END)"))
           .withColumn("names", F.expr(
               "CASE WHEN parse_error IS NULL THEN transform(__named, (n, i) -> "
               "CASE WHEN size(filter(slice(__named, 1, i), x -> x = n)) > 0 "
               "THEN concat(n, '.', size(filter(slice(__named, 1, i), x -> x = n))) ELSE n END) END"))
           .withColumn("cells", F.expr(
               "CASE WHEN parse_error IS NULL THEN transform(__read, r -> "
               "transform(sequence(0, size(__hdr) - 1), j -> "
               f"CASE WHEN get(r, j) IN ({nulls}) THEN NULL ELSE get(r, j) END)) END"))
           .withColumn("n_rows", F.expr("CASE WHEN parse_error IS NULL THEN size(__read) END"))
           )
    return out.drop("__text", "__parts", "__lines", "__hdr", "__data", "__read", "__named")


def column_values_sql() -> str:
    """SQL: array<struct<ordinal, name, vals>> pivoting ``cells`` into columns of ``names``.

    ``names`` and ``cells`` are also referenced outside the lambdas (the
    null guard), which keeps the optimizer from inlining their parse into
    the per-column lambda, where it would be evaluated once per column.
    """
    return ("CASE WHEN names IS NULL OR cells IS NULL THEN NULL ELSE "
            "transform(sequence(0, size(names) - 1), j -> named_struct("
            "'ordinal', j + 1, 'name', names[j], 'vals', transform(cells, r -> get(r, j)))) END")


def column_type_sql(vals: str) -> str:
    """SQL: the dtype of a column from its values (nulls already applied)."""
    bools = sql_list(BOOL_SPELLINGS)
    nn = f"size(filter({vals}, v -> v IS NOT NULL))"
    return (f"CASE WHEN size({vals}) = 0 THEN 'object' "
            f"WHEN {nn} = size({vals}) AND forall({vals}, v -> {is_int_sql('v')}) THEN 'int64' "
            f"WHEN forall({vals}, v -> v IS NULL OR {is_number_sql('v')}) THEN 'float64' "
            f"WHEN {nn} = size({vals}) AND forall({vals}, v -> v IN ({bools})) THEN 'bool' "
            f"ELSE 'object' END")


def typed_text_sql(vals: str, dtype: str) -> str:
    """SQL: the non-null values of a column as text of their parsed type."""
    nonnull = f"filter({vals}, v -> v IS NOT NULL)"
    return (f"CASE {dtype} "
            f"WHEN 'int64' THEN transform({nonnull}, v -> cast(cast(v AS BIGINT) AS STRING)) "
            f"WHEN 'float64' THEN transform({nonnull}, v -> {float_text_sql('v')}) "
            f"WHEN 'bool' THEN transform({nonnull}, v -> CASE WHEN lower(v) = 'true' "
            f"THEN 'True' ELSE 'False' END) "
            f"ELSE {nonnull} END")
