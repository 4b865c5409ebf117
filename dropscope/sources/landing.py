"""Landed CSV files: validation, header alignment and parsing from raw bytes.

Files land as rows of (file_name, folder, content bytes, received_at). Each
file is one row, so validating and parsing a file is a projection over that
row (split into lines, then fields) with no shuffle; only the explode into
data lines multiplies rows. Headers differ between files in case, order and
surrounding spaces, so fields are addressed by normalised header name, never
by position.

Format: ';' separators, '"' quoting with doubled quotes as escapes, '\\n' or
'\\r\\n' line ends, UTF-8. A quoted field may hold line breaks. A row with a non-empty field beyond the header
rejects its whole file; short rows are padded with nulls; empty fields are
null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropscope.functions.text import normalize_header

# Split on ';' only when an even number of quotes follows, i.e. outside quotes.
FIELD_SEPARATOR = ';(?=(?:[^"]*"[^"]*")*[^"]*$)'
FOLDERS = ("dados_pessoais_discentes", "matriculas", "situacao_discentes")
# Alternative spelling of the student key header in enrolment files.
KEY_ALIASES = {"discente": "id_discente"}

STUDENT_COLUMNS = ("id_discente", "nivel_ensino", "status", "sexo", "raca", "ano_nascimento",
                   "ano_ingresso", "periodo_ingresso", "cotista", "curso", "forma_ingresso")
ENROLMENT_COLUMNS = ("id_discente", "id_turma", "descricao", "media_final",
                     "numero_total_faltas", "reposicao")
STATUS_COLUMNS = ("id_discente", "situacao", "ano_alteracao_situacao",
                  "periodo_alteracao_situacao", "data_alteracao_situacao")
COLUMNS_BY_FOLDER = {
    "dados_pessoais_discentes": STUDENT_COLUMNS,
    "matriculas": ENROLMENT_COLUMNS,
    "situacao_discentes": STATUS_COLUMNS,
}


# A quote within an unquoted field, such as 5" pipe; it opens nothing.
STRAY_QUOTE = '[^;\r\n"]"(?:"")*[^;\r\n"]'
# Stands for a line break inside quotes while a text is cut into lines.
_HELD_BREAK = "\x00"


def split_lines(text: Column) -> Column:
    """Rows of a CSV text. Line breaks inside quotes don't end a row.

    Every second piece between quotes lies inside them, as a doubled quote opens
    and closes at once. That fails after a stray quote, so a text with one is cut at each line break.
    """
    inside = F.array_join(F.transform(F.split(text, '"'), lambda part, i: F.when(
        i % 2 == 1, F.replace(part, F.lit("\n"), F.lit(_HELD_BREAK))).otherwise(part)), '"')
    spans_lines = text.rlike('"[^"]*\n[^"]*"') & ~text.rlike(STRAY_QUOTE) & ~text.contains(_HELD_BREAK)
    whole = lambda row: F.regexp_replace(row, "\r\\z", "")
    # The choice stands outside the transforms, which would make it anew for every row.
    return F.when(spans_lines, F.transform(
        F.split(inside, "\n"), lambda row: F.replace(whole(row), F.lit(_HELD_BREAK), F.lit("\n"))
    )).otherwise(F.transform(F.split(text, "\n"), whole))


def unquote(field: Column) -> Column:
    """Remove surrounding quotes and undouble inner quotes of a quoted field;
    an unquoted field is returned as it is."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_extract(field, '^"([\\s\\S]*)"$', 1)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def split_fields(line: Column) -> Column:
    """Raw (still quoted) fields of one CSV line."""
    return F.split(line, FIELD_SEPARATOR)


def _normalised_names(header_line: Column) -> Column:
    names = F.transform(split_fields(header_line), lambda f: normalize_header(unquote(f)))
    return F.transform(names, lambda n: _alias(n))


def _alias(name: Column) -> Column:
    expr = None
    for raw, canonical in KEY_ALIASES.items():
        expr = (F.when(name == raw, canonical) if expr is None
                else expr.when(name == raw, canonical))
    return expr.otherwise(name)


def inspect_files(landing_files: DataFrame) -> DataFrame:
    """One row per landed file with its lines, header names and verdict.

    ``reason`` is null for an accepted file, else ``not_csv`` (not a .csv
    directly in its folder), ``encoding`` (not valid UTF-8) or ``extra_field``
    (a row with a non-empty field beyond the header), first match winning.
    """
    name_ok = (F.col("file_name").startswith(F.concat(F.col("folder"), F.lit("/")))
               & F.col("file_name").endswith(".csv")
               & ~F.substring_index(F.col("file_name"), "/", -1).contains("/")
               & (F.size(F.split(F.col("file_name"), "/")) == 2))
    text = F.col("content").cast("string")
    body = F.regexp_replace(text, "\r?\n$", "")
    lines = split_lines(body)
    files = landing_files.select(
        "file_name", "folder", "received_at", name_ok.alias("_name_ok"),
        F.is_valid_utf8(text).alias("_utf8"), lines.alias("_lines"))
    names = _normalised_names(F.col("_lines")[0])
    width = F.size(split_fields(F.col("_lines")[0]))
    extra = F.exists(
        F.slice(F.col("_lines"), 2, 1 << 30),
        lambda l: F.exists(F.slice(split_fields(l), width + 1, 1 << 30),
                           lambda f: unquote(f) != ""))
    files = files.withColumn("_names", names)
    reason = (F.when(~F.col("_name_ok"), "not_csv")
              .when(~F.col("_utf8"), "encoding")
              .when(extra, "extra_field"))
    return files.withColumn("reason", reason)


def rejected_files(landing_files: DataFrame) -> DataFrame:
    """Every landed file that ingestion skips, with the first reason."""
    return (inspect_files(landing_files).where(F.col("reason").isNotNull())
            .select("file_name", "folder", "reason", "received_at"))


def data_lines(accepted: DataFrame) -> DataFrame:
    """One row per data line of accepted files: file_name, folder, line_no
    (1-based, header is line 1), raw fields and the file's header names."""
    return (accepted.select("file_name", "folder", "_names",
                            F.posexplode("_lines").alias("_pos", "_line"))
            .where(F.col("_pos") > 0)
            .select("file_name", "folder", (F.col("_pos") + 1).cast("int").alias("line_no"),
                    "_names", split_fields("_line").alias("_fields")))


def field_value(name: str) -> Column:
    """Value of header ``name`` in the current line (first such column wins);
    null when the file lacks the column, the row is short or the field is empty."""
    pos = F.array_position(F.col("_names"), name)
    raw = F.when(pos > 0, F.try_element_at(F.col("_fields"), pos.cast("int")))
    value = unquote(raw)
    return F.when(value != "", value)


def ingest_folder(landing_files: DataFrame, folder: str) -> DataFrame:
    """Aligned table of one folder's accepted files (columns by header name)."""
    columns = COLUMNS_BY_FOLDER[folder]
    accepted = inspect_files(landing_files.where(F.col("folder") == folder)).where(
        F.col("reason").isNull())
    return data_lines(accepted).select(
        "file_name", "line_no", *[field_value(c).alias(c) for c in columns])


def ingest_long(landing_files: DataFrame) -> DataFrame:
    """All accepted files in long form: one row per data line and header
    column (first occurrence of a repeated name only)."""
    accepted = inspect_files(landing_files).where(F.col("reason").isNull())
    lines = data_lines(accepted)
    cells = lines.select(
        "file_name", "line_no", "folder", "_names", "_fields",
        F.posexplode("_names").alias("_cpos", "column"))
    first_of_name = F.array_position(F.col("_names"), F.col("column")) == F.col("_cpos") + 1
    raw = F.try_element_at(F.col("_fields"), (F.col("_cpos") + 1).cast("int"))
    value = unquote(raw)
    return cells.where(first_of_name).select(
        "file_name", "line_no", "folder", "column", F.when(value != "", value).alias("value"))


def header_variants(landing_files: DataFrame) -> DataFrame:
    """Distinct header spellings per folder among well-named UTF-8 files."""
    files = inspect_files(landing_files).where(F.col("_name_ok") & F.col("_utf8"))
    raw_names = F.transform(split_fields(F.col("_lines")[0]),
                            lambda f: normalize_header(unquote(f)))
    return (files.select("folder", F.col("_lines")[0].alias("header"), "received_at",
                         raw_names.alias("columns"))
            .groupBy("folder", "header", "columns")
            .agg(F.count(F.lit(1)).alias("files"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"))
            .select("folder", "header", "files", "first_received", "last_received", "columns"))
