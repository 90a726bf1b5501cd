"""Column expressions used by the cleaning, feature and report jobs.

All are built from Spark SQL functions, so they run inside whole-stage codegen.
Missing values follow SQL rules: a comparison with NULL is not true, and the
helpers below say where NULL maps to a value.
"""

from __future__ import annotations

from datetime import datetime
from typing import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_values(c: str | Column, mapping: Mapping, default=None) -> Column:
    """Exact-match recode; values not in ``mapping`` (and NULL) get ``default``."""
    c = col(c)
    expr = None
    for key, value in mapping.items():
        expr = (F.when(c == F.lit(key), F.lit(value)) if expr is None
                else expr.when(c == F.lit(key), F.lit(value)))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def clip(c: str | Column, lo: float | None, hi: float | None) -> Column:
    """Clamp to ``[lo, hi]``; NULL stays NULL (unlike ``least``/``greatest``)."""
    c = col(c)
    out = c
    if lo is not None:
        out = F.when(c < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(c > F.lit(hi), F.lit(hi)).otherwise(out)
    return out


def bin_values(c: str | Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label right-closed bins ``(edges[i], edges[i+1]]``; outside or NULL gives NULL."""
    if len(edges) != len(labels) + 1:
        raise ValueError("need one more edge than labels")
    c = col(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (c > F.lit(lo)) & (c <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def indicator(condition: Column) -> Column:
    """A predicate as 0/1 (int); a NULL predicate gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def to_number(c: str | Column) -> Column:
    """Parse a number; bad input gives NULL."""
    return col(c).try_cast("double")


def age_from_year(c: str | Column, as_of_year: int) -> Column:
    """Age in years from a birth year; NULL stays NULL."""
    return F.lit(float(as_of_year)) - col(c).cast("double")


# A timestamp written exactly as 'YYYY-MM-DD HH:MM:SS'.
STRICT_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_utc_timestamp(c: str | Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text of the exact form ``YYYY-MM-DD HH:MM:SS`` as a UTC instant.

    Anything else (ISO text with ``T``/``Z``, impossible dates such as
    ``0000-00-00 00:00:00``, empty text) gives NULL. The result does not depend
    on the session time zone.
    """
    c = col(c)
    parsed = F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit(fmt + " Z"))
    return F.when(c.rlike(STRICT_TIMESTAMP_PATTERN), parsed)


def epoch_seconds(ts: datetime) -> int:
    return int(ts.timestamp())


def elapsed_days(ts: str | Column, as_of: datetime) -> Column:
    """Whole 24-hour periods from ``ts`` to ``as_of``, floored (negative if after)."""
    seconds = F.lit(epoch_seconds(as_of)) - F.unix_seconds(col(ts))
    return F.floor(seconds / F.lit(86400)).cast("double")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / F.lit(86400)).cast("int"))


def utc_text(ts: str | Column) -> Column:
    """A timestamp as ``YYYY-MM-DD HH:MM:SS`` in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(col(ts))
    day = F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))
    secs = F.pmod(seconds, F.lit(86400))
    return F.format_string("%s %02d:%02d:%02d", F.date_format(day, "yyyy-MM-dd"),
                           (secs / 3600).cast("int"), ((secs % 3600) / 60).cast("int"),
                           (secs % 60).cast("int"))


def strip_unicode(c: str | Column) -> Column:
    """Remove surrounding Unicode white space (what Python's ``str.strip`` removes)."""
    return F.regexp_replace(col(c), r"^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$", "")


def split_tags(c: str | Column) -> Column:
    """Split comma-separated tags and strip each piece; empty pieces stay as ''."""
    return F.transform(F.split(col(c), ",", -1), lambda piece: strip_unicode(piece))


def tag_column_name(tag: str | Column) -> Column:
    """``tag_`` plus the tag lower-cased, each space replaced by ``_``."""
    return F.concat(F.lit("tag_"), F.replace(F.lower(col(tag)), F.lit(" "), F.lit("_")))


def has_tag(text: str | Column, tag: str | Column, match: str = "substring") -> Column:
    """0/1: does the tag text hold ``tag``? NULL text gives 0.

    ``substring`` tests a case-sensitive substring of the whole text, so
    ``Rice`` flags ``Rice Bowls``; ``token`` compares the stripped pieces.
    """
    text, tag = col(text), col(tag) if not isinstance(tag, str) else F.lit(tag)
    if match == "substring":
        return indicator(F.instr(text, tag) > 0)
    if match == "token":
        return indicator(F.array_contains(split_tags(text), tag))
    raise ValueError(f"unknown match {match!r}")


def weighted_sum(terms: Iterable[tuple[float, Column]]) -> Column:
    """Linear combination ``sum(w * expr)``."""
    total = None
    for weight, expr in terms:
        term = F.lit(weight) * expr
        total = term if total is None else total + term
    return total


def submission_line(customer: str | Column, location: str | Column, vendor: str | Column,
                    target: str | Column | int = 0) -> Column:
    """``<customer> X <location> X <vendor> <target>``, numbers in plain decimal."""
    target = F.lit(target) if isinstance(target, int) else col(target)
    return F.concat_ws(" ", col(customer), F.lit("X"), col(location).cast("string"), F.lit("X"),
                       col(vendor).cast("string"), target.cast("string"))


def percentage(part: str | Column, whole: str | Column, digits: int = 2) -> Column:
    """``100 * part / whole`` rounded half to even; a zero whole gives NULL."""
    return F.bround(F.try_divide(col(part).cast("double") * F.lit(100.0), col(whole).cast("double")),
                    digits)


def safe_divide(a: str | Column, b: str | Column) -> Column:
    """``a / b`` as double; a zero or NULL divisor gives NULL."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def row_hashes(columns: Sequence[str]) -> list[Column]:
    """Two 64-bit hashes that tell rows apart: 16 bytes, however wide the row.

    A hash skips NULLs, so which values are NULL goes in as well.
    """
    values = [F.col(f"`{c}`") for c in columns]
    missing = F.concat(*[F.when(value.isNull(), "1").otherwise("0") for value in values])
    return [F.xxhash64(missing, *values).alias("_hash"), F.xxhash64(*reversed(values), missing).alias("_other_hash")]
