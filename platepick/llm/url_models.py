"""Allow or block web addresses by site rules and, beyond them, by how they are spelled.

Rules decide the addresses they fit. These addresses train two character
models, one of allowed and one of blocked addresses, which then judge the rest:
smoothed variable-order Markov models that predict each character from up to
``ORDER`` characters before it and lean on shorter contexts where longer ones
are rare. An address is blocked if its log-likelihood difference for each character
falls below a cutoff calibrated on allowed addresses kept out of the training.

Everything is DataFrame and SQL work: models are tables of counts by gram.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platepick.llm.common import written

ORDER = 4
#: Weight, in observations, of the shorter context's prediction.
SMOOTHING = 4.0
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def address_parts(url: str) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a URL column; both empty for null and without ``://``."""
    rest = F.expr(f"if(locate('://', {url}) > 0, substr({url}, locate('://', {url}) + 3), '')")
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def spelling(url: str) -> Column:
    """The whole address as written, with A-Z lower-cased up to the end of the host; empty for null."""
    start = F.regexp_extract(url, r"^[^/?#]*://[^/?#]*", 0)
    return F.coalesce(F.concat(F.translate(start, UPPER, LOWER), F.substr(F.col(url), F.length(start) + 1)), F.lit(""))


def fitting_rule(rules: Sequence[str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, or null.

    A rule is a host and the start of a path, like ``example.org/en/``; it fits
    the host, its subdomains and every path that starts so.
    """
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        host, slash, path = rule.partition("/")
        fits = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        chosen = F.when(fits & F.col("path").startswith(slash + path), F.lit(rule)).otherwise(chosen)
    return chosen


def gram_evidence(grams: DataFrame) -> DataFrame:
    """Log-likelihood difference of each gram's last character given those before it.

    ``grams`` has distinct ``gram`` of ``ORDER + 1`` characters with counts
    ``allowed`` and ``blocked``. Orders are added from the shortest up: each
    prediction is the counted share, smoothed towards that of the order below.
    The larger class's counts are first scaled down to the total of the smaller
    one: with more data it would else give less room to unseen spelling.
    """
    total = grams.agg(F.sum("allowed"), F.sum("blocked")).first()
    least = min(total[0] or 0, total[1] or 0)
    grams = grams.select("gram", *((F.col(c) * (least / n if n else 0.0)).alias(c) for c, n in zip(("allowed", "blocked"), total)))
    sums = [F.sum(c).alias(c) for c in ("allowed", "blocked")]
    below = None
    for order in range(ORDER + 1):
        counted = grams.groupBy(F.expr(f"right(gram, {order + 1})").alias("gram")).agg(*sums)
        context = F.expr(f"left(gram, {order})")
        totals = counted.groupBy(context.alias("context")).agg(*(F.sum(c).alias(f"all_{c}") for c in ("allowed", "blocked")))
        level = counted.withColumn("context", context).join(totals, "context")
        if below is None:
            level = level.withColumns({"p_allowed": F.lit(1 / 256), "p_blocked": F.lit(1 / 256)})
        else:
            level = level.withColumn("shorter", F.expr(f"right(gram, {order})")).join(below, "shorter")
        below = written(level.select(F.col("gram").alias("shorter"), *(
            ((F.col(c) + SMOOTHING * F.col(f"p_{c}")) / (F.col(f"all_{c}") + SMOOTHING)).alias(f"p_{c}")
            for c in ("allowed", "blocked"))), "gram-model")
    return below.select(F.col("shorter").alias("gram"), F.ln(F.col("p_allowed") / F.col("p_blocked")).alias("evidence"))


def judge_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str], max_wrong: float = 0.02) -> DataFrame:
    """Verdict on the ``url`` of every page.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored. Returns
    one row for each with ``page_id``, ``host``, ``path``, ``rule`` (the longest
    that fits, or null), ``evidence`` (mean log-likelihood difference for each
    character of the whole url, positive for allowed spelling) and ``verdict``, ``allow`` or
    ``block``. At most about ``max_wrong`` of the addresses that rules allow would be
    blocked by spelling alone. Null, malformed and repeated urls are judged like
    any other; without allowed addresses to calibrate on, the cutoff is zero.
    """
    host, path = address_parts("url")
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), spelling("url").alias("address"))
    parsed = parsed.withColumn("rule", fitting_rule([*allow, *block])).withColumn("allowed", F.col("rule").isin(*allow))
    addresses = written(parsed.groupBy("address").agg(F.first("allowed").alias("allowed"))
                        .withColumns({"marked": F.concat(F.lit("^" * ORDER), "address", F.lit("$")),
                                      "held_out": F.expr("crc32(address) % 5 = 0")}), "addresses")
    grams = addresses.select("address", "allowed", "held_out", F.explode(F.expr(
        f"transform(sequence(1, length(marked) - {ORDER}), i -> substr(marked, i, {ORDER + 1}))")).alias("gram"))
    trains = ~F.col("held_out")
    model = gram_evidence(written(grams.groupBy("gram").agg(
        F.count_if(trains & F.col("allowed")).alias("allowed"), F.count_if(trains & ~F.col("allowed")).alias("blocked")), "grams"))
    scored = written(grams.join(model, "gram").groupBy("address")
                     .agg(F.first("allowed").alias("allowed"), F.first("held_out").alias("held_out"), F.avg("evidence").alias("evidence")), "scored-addresses")
    good, bad = scored.where("held_out").agg(*(F.percentile_approx(F.when(verdict, F.col("evidence")), share, 10_000) for verdict, share in (
        (F.col("allowed"), max_wrong), (~F.col("allowed"), 1 - max_wrong)))).first()
    cutoff = 0.0 if good is None or bad is None else min(good, (good + bad) / 2)
    by_spelling = F.when(F.col("evidence") < cutoff, "block").otherwise("allow")
    return (parsed.join(scored.select("address", "evidence"), "address")
            .select("page_id", "host", "path", "rule", "evidence",
                    F.when(F.col("allowed"), "allow").when(~F.col("allowed"), "block").otherwise(by_spelling).alias("verdict")))
