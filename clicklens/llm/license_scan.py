"""Find the licenses that texts name, link to or quote, with column expressions only.

Hundreds of ordered rules are gated by cues and keywords, so that an ordinary text meets none of
their patterns. Where detections overlap, the widest and then the surest one stays.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.license_rules import PHRASE, Rule, by_cue, license_rules
from clicklens.llm.spans import bind, cut_at_matches, running

#: Characters that stand between words: ASCII other than letters and digits.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"


def spaced_words(text: Column) -> Column:
    """The words of ``text`` in their own case, each followed by one space."""
    return F.ltrim(F.regexp_replace(F.concat(F.coalesce(text, F.lit("")), F.lit(" ")),
                                    F.lit(_BETWEEN), F.lit(" ")))


def _count_words(words: Column) -> Column:
    return F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit("")))


def _rule_table(rules: list[Rule]) -> Column:
    """The rules as one constant array of cues with their rules."""
    def written(rule: Rule) -> str:
        return (f"named_struct('label', '{rule.label}', 'priority', {rule.priority}, 'confidence', "
                f"{rule.confidence}D, 'keyword', '{rule.keyword}', 'pattern', "
                rf"r'(?i)(?<![^ ]){rule.pattern} ')")

    groups = [f"named_struct('cue', '{cue}', 'rules', array({', '.join(map(written, group))}))"
              for cue, group in by_cue(rules).items()]
    return F.expr(f"array({', '.join(groups)})")


def _places(words: Column, rule: Column) -> Column:
    """Where ``rule`` matches: the first word, counted from 0, and the one after the last."""
    ends = running(F.transform(cut_at_matches(words, rule["pattern"]), _count_words),
                   lambda a, b: a + b)
    return bind(ends, lambda ends: F.filter(F.transform(ends, lambda end, i: F.when(
        i % 2 == 1, F.struct(F.get(ends, i - 1).alias("start"), end.alias("stop"),
                             rule["priority"].alias("priority"), rule["label"].alias("label"),
                             rule["confidence"].alias("confidence")))), F.isnotnull))


def _detections(words: Column, rules: list[Rule]) -> Column:
    """Every match of every rule, by start, then widest first, then surest first."""
    folded = F.lower(words)
    cued = bind(folded, lambda text: F.filter(F.flatten(F.transform(F.filter(
        _rule_table(rules), lambda g: F.contains(text, g["cue"])), lambda g: g["rules"])),
        lambda rule: F.contains(text, rule["keyword"])))
    found = F.flatten(F.transform(cued, partial(_places, words)))
    by_place = F.array_sort(F.transform(found, lambda d: F.struct(
        d["start"].alias("start"), (-d["stop"]).alias("before"), d["priority"].alias("priority"),
        d["label"].alias("label"), d["confidence"].alias("confidence"))))
    return F.transform(by_place, lambda d: F.struct(
        d["start"].alias("start"), (-d["before"]).alias("stop"), d["priority"].alias("priority"),
        d["label"].alias("label"), d["confidence"].alias("confidence")))


def _resolve(found: Column) -> Column:
    """Drop what lies inside another detection, then the less sure of overlapping neighbours."""
    def outer(found: Column) -> Column:
        reach = running(F.transform(found, lambda d: d["stop"]), F.greatest)
        return bind(reach, lambda reach: F.filter(found, lambda d, i: (i == 0) | (
            d["stop"] > F.get(reach, i - 1))))

    def surest(found: Column) -> Column:
        def keeps(d: Column, i: Column) -> Column:
            before, after = F.get(found, i - 1), F.get(found, i + 1)
            beaten = ((before["stop"] > d["start"]) & (before["priority"] <= d["priority"])
                      | (after["start"] < d["stop"]) & (after["priority"] < d["priority"]))
            return ~F.coalesce(beaten, F.lit(False))

        return F.filter(found, keeps)

    return bind(bind(found, outer), surest)


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Licenses in every text: ``doc_id``, ``n_words``, ``phrases``, ``licenses``, ``score``.

    Words are runs of letters, digits and characters beyond ASCII. ``phrases`` has every place of
    the plain phrases among the rules, ``licenses`` the detections that stand after overlaps are
    resolved; both have ``start`` and ``stop`` in words from 0, ``label``, ``priority`` and
    ``confidence``, in the order of the text. ``score`` is the surest detection's confidence, 0
    without any. A null or empty text has no words and no detections; rows are judged one by one,
    so repeated rows and ids give repeated results.
    """
    worded = docs.select("doc_id", spaced_words(F.col("text")).alias("_words"))
    found = worded.select("doc_id", _count_words(F.col("_words")).cast("bigint").alias("n_words"),
                          _detections(F.col("_words"), rules or license_rules()).alias("_found"))
    resolved = found.select(
        "doc_id", "n_words", F.filter("_found", lambda d: d["priority"] == PHRASE).alias("phrases"),
        _resolve(F.col("_found")).alias("licenses"))
    surest = F.array_max(F.transform("licenses", lambda d: d["confidence"]))
    return resolved.withColumn("score", F.coalesce(surest, F.lit(0.0)))
