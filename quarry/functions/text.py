"""String helpers: trimming, NULL tokens, delimited-field splitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Cell texts that mean "no value" in the landed order files (exact case).
NULL_TOKENS = ("", "null")


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing spaces; tabs and other white space stay."""
    return F.btrim(c, F.lit(" "))


def null_if_token(c: Column, tokens=NULL_TOKENS) -> Column:
    """NULL where the value equals one of ``tokens`` exactly."""
    return F.when(~c.isin(*tokens), c)


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip spaces from every string column in one projection."""
    return df.select(*[
        strip_spaces(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType)
        else F.col(f.name) for f in df.schema.fields])


def nullify(df: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Turn exact ``tokens`` into NULL in every string column."""
    return df.select(*[
        null_if_token(F.col(f.name), tokens).alias(f.name) if isinstance(f.dataType, StringType)
        else F.col(f.name) for f in df.schema.fields])


def split_delimited(line: Column, sep: str) -> Column:
    """Split a line on a single-character separator, keeping empty fields."""
    return F.split(line, _regex_escape(sep), -1)


def split_quoted(line: Column, sep: str = ",", quote: str = '"') -> Column:
    """Split one CSV line into its fields, honouring quotes.

    A field wholly enclosed in ``quote`` may contain the separator; a doubled
    quote inside it stands for one quote. One regular expression finds the
    fields and each is unquoted, all in the JVM.
    """
    return F.transform(_raw_cells(line, sep, quote), lambda f: unquote(f, quote))


def split_quoted_cells(line: Column, sep: str = ",", quote: str = '"') -> Column:
    """As ``split_quoted``, but an empty cell is NULL unless it stands in quotes."""
    return F.transform(_raw_cells(line, sep, quote), lambda f: F.when(f != "", unquote(f, quote)))


def _raw_cells(line: Column, sep: str, quote: str) -> Column:
    s, q = _regex_escape(sep), _regex_escape(quote)
    pattern = f"{s}({q}[^{q}]*+(?:{q}{q}[^{q}]*+)*{q}|[^{s}]*)"
    return F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(pattern), 1)


def unquote(field: Column, quote: str = '"') -> Column:
    """Strip the enclosing quotes of a quoted CSV field; a doubled quote
    inside stands for one quote. Unquoted fields are returned as they are."""
    return F.when(
        field.startswith(quote) & field.endswith(quote) & (F.length(field) >= 2),
        F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit(quote + quote), F.lit(quote)),
    ).otherwise(field)


def hyphens_to_spaces(c: Column) -> Column:
    """Every '-' becomes one space; NULL stays NULL."""
    return F.translate(c, "-", " ")


def normalize_text(c: Column) -> Column:
    """Lower-case; each run of white space or commas becomes one space; trimmed."""
    return F.trim(F.regexp_replace(F.lower(c), r"[\s,]+", " "))


def _regex_escape(ch: str) -> str:
    return "".join("\\" + c if c in r".^$*+?{}[]\|()" else ("\\t" if c == "\t" else c) for c in ch)
