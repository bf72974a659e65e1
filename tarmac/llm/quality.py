"""Text quality rules as a short-circuit cascade.

The rules run as one conditional expression that stops at the first rule to reject, and
a count is made only when a rule asks for it. They are tried in the order that rejects
most per second: each rule's time and share of rejections are measured on a sample
first. The order changes the time taken, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.storage import stored

SPACE = r"[ \t\n\x0B\f\r]+"
SYMBOLS = r"[^#*$%&|<>]+"
#: Rows of the sample on which the rules are timed.
SAMPLE_ROWS = 2000


def _let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), then)[0]


def _repeated_words(words: Column, size: int = 5) -> Column:
    """Words inside windows of ``size`` words that occur twice or more in the text."""

    def covered(windows: Column) -> Column:
        def places(ordered: Column) -> Column:
            def twice(x: Column, i: Column) -> Column:
                same = [F.coalesce(F.get(ordered, i + step)["hash"] == x["hash"], F.lit(False)) for step in (-1, 1)]
                return same[0] | same[1]

            return F.sort_array(F.transform(F.filter(ordered, twice), lambda x: x["at"]))

        ordered = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        start = F.struct(F.lit(0).alias("n"), F.lit(-size).alias("last"))
        return F.aggregate(
            _let(ordered, places), start,
            lambda seen, at: F.struct((seen["n"] + F.least(F.lit(size), at - seen["last"])).alias("n"), at.alias("last")),
            lambda seen: seen["n"])

    hashes = F.transform(words, lambda _, i: F.xxhash64(F.slice(words, i + 1, size)))
    windows = F.slice(hashes, 1, F.greatest(F.size(words) - size + 1, F.lit(0)))
    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))


class TextCounts:
    """What the rules count in a text, as expressions over it and its words; a null text counts as empty.

    Words are runs of non-white-space. ``n_words``; ``word_chars``: characters in
    words; ``n_symbols``: characters of ``#*$%&|<>``; ``n_lines``: lines with a word;
    ``n_dup_lines``: those equal to an earlier one; ``n_repeat_words``: words in
    5-word windows found twice or more, first ones included.
    """

    NAMES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

    def __init__(self, text: Column, words: Column):
        self.text, self.words = text, words

    def _lines(self, then: Callable[[Column], Column]) -> Column:
        return _let(F.filter(F.split(self.text, "\n"), lambda x: x.rlike(r"[^ \t\n\x0B\f\r]")), then)

    @property
    def n_words(self) -> Column:
        return F.size(self.words).cast("bigint")

    @property
    def word_chars(self) -> Column:
        return F.length(F.array_join(self.words, "")).cast("bigint")

    @property
    def n_symbols(self) -> Column:
        return F.length(F.regexp_replace(self.text, SYMBOLS, "")).cast("bigint")

    @property
    def n_lines(self) -> Column:
        return self._lines(lambda lines: F.size(lines).cast("bigint"))

    @property
    def n_dup_lines(self) -> Column:
        return self._lines(lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("bigint"))

    @property
    def n_repeat_words(self) -> Column:
        return _repeated_words(self.words).cast("bigint")

    @property
    def letters(self) -> Column:
        return F.length(F.regexp_replace(self.text, r"\P{L}+", ""))

    @property
    def capitals(self) -> Column:
        return F.length(F.regexp_replace(self.text, r"\P{Lu}+", ""))


class _Counted(TextCounts):
    """Counts that are made already, as the fields of a struct."""

    def __init__(self, text: Column, counts: Column):
        self.text, self.counts = text, counts

    def __getattribute__(self, name: str):
        return self.counts[name] if name in TextCounts.NAMES else super().__getattribute__(name)


#: A condition on a text's counts that rejects it.
Rule = Callable[[TextCounts], Column]


def base_rules() -> dict[str, Rule]:
    """Fewer than 10 words, or over a fifth of them in repeated windows."""
    return {"few_words": lambda t: t.n_words < 10, "repeated_words": lambda t: 100 * t.n_repeat_words > 20 * t.n_words}


def default_rules() -> dict[str, Rule]:
    """Rules beyond the base ones: symbols, repeated lines, odd word lengths, few letters, mostly capitals."""
    return {
        "symbols": lambda t: 10 * t.n_symbols > t.n_words,
        "repeated_lines": lambda t: 10 * t.n_dup_lines > 3 * t.n_lines,
        "word_length": lambda t: ~t.word_chars.between(3 * t.n_words, 10 * t.n_words),
        "few_letters": lambda t: 2 * t.letters < t.word_chars,
        "capitals": lambda t: 2 * t.capitals > t.letters,
    }


def _counting(text: Column, then: Callable[[TextCounts], Column]) -> Column:
    """``then`` of the text's counts, with the text split into words once, wherever the optimiser moves the expression."""
    return _let(F.coalesce(text, F.lit("")), lambda x: _let(F.array_remove(F.split(x, SPACE), ""), lambda words: then(TextCounts(x, words))))


def _passes(counts: TextCounts, rules: list[Rule]) -> Column:
    """Whether none of the rules holds; those after the first that does are not evaluated."""
    case = reduce(lambda case, rule: case.when(F.coalesce(rule(counts), F.lit(False)), False), rules, F.when(F.lit(False), False))
    return case.otherwise(True)


def cascade_order(texts: DataFrame, rules: dict[str, Rule], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the rules by rejections per second on the first ``sample_rows`` rows of the only column."""
    sample = stored(texts.toDF("text").limit(sample_rows), "rule-sample")

    def measured(rule: Rule) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(_counting(F.col("text"), rule))).first()[0]
        return time.perf_counter() - began, rejected

    # What a job takes without a rule is not the rule's cost.
    idle = min(measured(lambda t: F.lit(False))[0] for _ in range(2))
    worth = {name: (lambda cost, rejected: rejected / max(cost - idle, 1e-3))(*measured(rule)) for name, rule in rules.items()}
    return sorted(rules, key=lambda name: -worth[name])


def judge_quality(docs: DataFrame, rules: dict[str, Rule] | None = None, text_column: str = "text") -> DataFrame:
    """Add the counts of :class:`TextCounts`, ``base_failed`` and ``kept`` to every document.

    ``base_failed`` is true if one of :func:`base_rules` holds, ``kept`` if neither they
    nor ``rules`` (by default :func:`default_rules`) do. Null and empty texts have no
    words and fail. Columns of ``docs`` that have one of these names are replaced.
    """
    rules = rules or default_rules()
    order = cascade_order(docs.select(text_column), rules)
    counts = _counting(F.col(text_column), lambda t: F.struct(*(getattr(t, name).alias(name) for name in TextCounts.NAMES)))

    def judged(counts: Column) -> Column:
        made = _Counted(F.coalesce(text_column, F.lit("")), counts)
        base = ~_passes(made, [*base_rules().values()])
        kept = _passes(made, [*base_rules().values(), *(rules[name] for name in order)])
        return F.struct(*(counts[name].alias(name) for name in TextCounts.NAMES), base.alias("base_failed"), kept.alias("kept"))

    names = [*TextCounts.NAMES, "base_failed", "kept"]
    others = [c for c in docs.columns if c not in names]
    return docs.select(*others, F.inline(F.array(_let(counts, judged))))


def keep_good(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs``, with the same columns, without the documents that the base and default rules reject.

    Null and empty texts have no words and go.
    """
    rules = base_rules() | default_rules()
    order = cascade_order(docs.select(text_column), rules)
    return docs.where(_counting(F.col(text_column), lambda t: _passes(t, [rules[name] for name in order])))
