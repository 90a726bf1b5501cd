"""Document quality rules whose cutoffs come with a guarantee on wrong rejections.

Simple measures of a text (share of symbols, of repeated lines, of repeated
words) reject junk if their cutoffs are right. Here labelled documents choose
the cutoffs: for every language and measure, each cutoff of a fixed grid is
tested on the documents labelled good. The exact binomial tail gives the
chance to see so few wrong rejections if the true rate were above the limit;
where that chance is below the allowed risk, the cutoff is certified. The risk
is divided among all languages and measures. Cutoffs of one measure need no
further division: a looser one rejects no more, so they are certified in fixed
order from the loosest on until one fails, and the last certified one applies.
A language with too few labels certifies none, and its documents are kept.

Everything is DataFrame and SQL work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platepick.llm.common import written

#: Each measure, from the counts of :func:`text_measures`.
MEASURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
}
#: Cutoffs to test for each measure; a document above its measure's cutoff is rejected.
CUTOFFS = {
    "symbol_share": (0.05, 0.08, 0.12, 0.2, 0.3, 0.5),
    "repeated_line_share": (0.3, 0.4, 0.5, 0.6, 0.8),
    "repeated_word_share": (0.2, 0.25, 0.3, 0.35, 0.4, 0.45),
}
WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Low bits of a packed window that hold its position; the others hold its hash.
POSITION_BITS = 26


def repeated_words(words: str, window: int = 3) -> Column:
    """Words of the array ``words`` in windows found twice or more in it, the first time included.

    Windows are packed into integers, hash above position, and sorted, so equal
    ones are neighbours; the words themselves confirm each match.
    """
    low = (1 << POSITION_BITS) - 1
    hashed = ", ".join(f"w[i + {i}]" for i in range(window))
    packed = f"""transform(array({words}), w -> transform(if(size(w) < {window}, cast(array() as array<int>), sequence(0, size(w) - {window})),
        i -> (xxhash64({hashed}) & {~low}L) | i))[0]"""
    same = " and ".join(f"v.w[int(a & {low}L) + {i}] = v.w[int(b & {low}L) + {i}]" for i in range(window))
    found = f"""transform(array(struct({words} as w, sort_array({packed}) as s)), v -> zip_with(v.s, slice(v.s, 2, greatest(size(v.s) - 1, 0)),
        (a, b) -> if((a & {~low}L) = (b & {~low}L) and {same}, array(a & {low}L, b & {low}L), null)))[0]"""
    places = f"sort_array(array_distinct(flatten(array_compact({found}))))"
    return F.expr(f"""aggregate({places}, struct(0L as words, {-window}L as last),
        (s, at) -> struct(s.words + least({window}L, at - s.last) as words, at as last), s -> s.words)""")


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts of words, symbols and repetition for every text; a null text has none of anything.

    Returns ``doc_id``, ``lang``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_lines`` and ``n_dup_lines`` (lines with a word, and those equal to an
    earlier one) and ``n_repeat_words``.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE)), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, WHITE_SPACE, "") != "")
    return (docs.select("doc_id", "lang", text.alias("text"), words.alias("words"), lines.alias("lines"))
            .select("doc_id", "lang", F.size("words").cast("bigint").alias("n_words"),
                    F.length(F.translate("text", WHITE_SPACE, "")).cast("bigint").alias("word_chars"),
                    (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
                    F.size("lines").cast("bigint").alias("n_lines"),
                    (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
                    repeated_words("words").alias("n_repeat_words")))


def certified(wrong: str, good: str, limit: float, risk: float) -> Column:
    """Whether ``wrong`` rejections among ``good`` documents rule out a true rate above ``limit``.

    That is, whether the binomial probability of at most ``wrong`` rejections
    at the rate ``limit`` is at most ``risk``. Its terms are summed as
    logarithms, each from the one before. More wrong rejections than
    ``limit * good`` never certify, so there the sum is not needed.
    """
    odds = f"ln({limit}D / (1 - {limit}D))"
    first = f"{good} * ln(1 - {limit}D)"
    total = f"""aggregate(if({wrong} > 0, sequence(1L, {wrong}), cast(array() as array<bigint>)), struct({first} as term, {first} as total),
        (s, i) -> struct(s.term + ln(({good} - i + 1) / i) + {odds} as term,
            greatest(s.total, s.term + ln(({good} - i + 1) / i) + {odds})
            + ln(1 + exp(-abs(s.total - s.term - ln(({good} - i + 1) / i) - {odds}))) as total), s -> s.total)"""
    return F.expr(f"case when {wrong} > {limit}D * {good} then false else {total} <= ln({risk}D) end")


def certified_cutoffs(measured: DataFrame, labels: DataFrame, max_wrong: float, risk: float) -> DataFrame:
    """Strictest certified cutoff of every measure by ``lang``: one row each, null where none is.

    Together the measures wrongly reject at most ``max_wrong`` of the good
    documents of any language, with probability ``1 - risk`` for all at once.
    """
    good = measured.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id")
    tests = [(name, cutoff) for name in MEASURES for cutoff in CUTOFFS[name]]
    counted = good.groupBy("lang").agg(F.count("*").alias("good"), F.array(*(
        F.struct(F.lit(name).alias("measure"), F.lit(cutoff).alias("cutoff"),
                 F.count_if(F.expr(MEASURES[name]) > cutoff).alias("wrong")) for name, cutoff in tests)).alias("tests"))
    languages = max(1, counted.count())
    passed = (counted.select("lang", "good", F.inline("tests"))
              .where(certified("wrong", "good", max_wrong / len(MEASURES), risk / len(MEASURES) / languages)))
    return passed.groupBy("lang").agg(*(F.min(F.when(F.col("measure") == name, F.col("cutoff"))).alias(name) for name in MEASURES))


def judge_documents(docs: DataFrame, labels: DataFrame, max_wrong: float = 0.03, risk: float = 0.05) -> DataFrame:
    """Measures of every document and whether the quality rules keep it.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``, ``labels`` ``doc_id`` and
    ``quality`` (1: good); other columns are ignored. Returns the columns of
    :func:`text_measures` for every row, repeats included, with ``base_failed``
    (under 50 words, or over half of them in repeated windows) and ``kept``: not
    base-failed and above no certified cutoff. A null language is one of its own.
    """
    measured = written(text_measures(docs), "text-measures")
    cutoffs = written(certified_cutoffs(measured, labels, max_wrong, risk), "rule-cutoffs").withColumnRenamed("lang", "of_lang")
    above = " or ".join(f"coalesce({measure} > {name}, false)" for name, measure in MEASURES.items())
    return (measured.join(cutoffs, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
            .withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
            .withColumn("kept", F.expr(f"not base_failed and not ({above})"))
            .select(*measured.columns, "base_failed", "kept"))
