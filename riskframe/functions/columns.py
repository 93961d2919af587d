"""Column expressions shared by the jobs. All run inside the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode White_Space plus the
# information separators U+001C..U+001F.
BLANKS = "".join(filter(str.isspace, map(chr, range(0x3001))))
# Line boundaries of str.splitlines().
LINE_BREAK = r"\r\n|[\n\r\x{0B}\x{0C}\x{1C}\x{1D}\x{1E}\x{85}\x{2028}\x{2029}]"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing whitespace as str.strip() does."""
    return F.btrim(col(c), F.lit(BLANKS))


def split_lines(c: Column | str) -> Column:
    """Split text into lines as str.splitlines(): no trailing empty line, [] for ''."""
    text = col(c)
    body = F.regexp_replace(text, rf"(?:{LINE_BREAK})\z", "")
    return F.when(text.isNull(), F.lit(None)).when(text == "", F.array().cast("array<string>")) \
        .otherwise(F.split(body, LINE_BREAK, -1))


def safe_ln(c: Column | str) -> Column:
    """Natural log, NULL for non-positive or NULL input."""
    x = col(c)
    return F.when(x > 0, F.log(x))


def null_unless_between(c: Column | str, lo: float, hi: float) -> Column:
    """Keep a value inside [lo, hi] (inclusive), NULL otherwise."""
    x = col(c)
    return F.when(x.between(lo, hi), x)


def null_codes(c: Column | str, codes: Sequence[float]) -> Column:
    """NULL where the value is one of the refusal codes."""
    x = col(c)
    return F.when(~x.isin(*codes), x)


def snap_zero(c: Column | str, eps: float) -> Column:
    """Set magnitudes below eps to 0."""
    x = col(c)
    return F.when(F.abs(x) < eps, F.lit(0.0)).otherwise(x)


def safe_ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """num/den as double; ``default`` when the denominator is 0 or NULL."""
    r = F.try_divide(num.cast("double"), den.cast("double"))
    return r if default is None else F.coalesce(r, F.lit(default))


def tokens(c: Column | str) -> Column:
    """Distinct lower-case runs of ASCII letters and digits."""
    return F.array_distinct(F.regexp_extract_all(F.lower(col(c)), F.lit("[a-z0-9]+"), 0))


def plain_double(c: Column | str) -> Column:
    """Shortest round-trip decimal text of a double, never in exponent form.

    Java prints the shortest digits but switches to ``1.0E7`` / ``1.0E-5``
    outside [1e-3, 1e7); those are rewritten in plain positional form with at
    least one digit after the point (``10000000.0``, ``0.00001``).
    """
    x = col(c)
    s = x.cast("string")
    neg = F.startswith(s, F.lit("-"))
    mag = F.regexp_replace(s, "^-", "")
    mant = F.substring_index(mag, "E", 1)
    exp = F.substring_index(mag, "E", -1).cast("int")
    # Java mantissas have exactly one digit before the point.
    digits = F.regexp_replace(F.regexp_replace(mant, r"\.", ""), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    int_len = exp + 1
    ndig = F.length(digits)
    pos_form = F.when(
        ndig <= int_len,
        F.concat(digits, F.repeat(F.lit("0"), int_len - ndig), F.lit(".0")),
    ).otherwise(F.concat(F.left(digits, int_len), F.lit("."), F.right(digits, ndig - int_len)))
    neg_form = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    expanded = F.when(exp >= 0, pos_form).otherwise(neg_form)
    expanded = F.when(neg, F.concat(F.lit("-"), expanded)).otherwise(expanded)
    return F.when(x.isNull(), F.lit(None).cast("string")) \
        .when(F.contains(s, F.lit("E")), expanded).otherwise(s)


def barrier(df: DataFrame) -> DataFrame:
    """Compute every column of ``df`` once and expose the values as new columns.

    Downstream projections would otherwise inline wide expressions (such as
    JSON type tags) into every place that uses them; a generator's output can
    not be inlined, so each expression runs once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
