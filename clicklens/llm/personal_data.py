"""Personal data and credentials in texts, found with column expressions only.

Four kinds have exact patterns and checks: ``email``, ``ip``, ``card`` and ``phone``. A fifth,
``secret``, covers access keys, tokens and passwords, which no single pattern tells from
harmless codes. Weak labelers vote on every code-like word; expectation-maximisation over the
counts of their vote patterns estimates how reliable each is; and a classifier trained on the
resulting probabilities decides on each word.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklens.llm.spans import MARK, bind, cut_at_matches, running

#: Patterns by kind. Possessive repeats and look-behinds keep their cost in proportion to the
#: text and change no match.
PATTERNS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
              r"(?:\.[A-Za-z0-9-]++)++"),
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

#: Characters of a text that are kept together while parts of it are replaced.
PAGE = 1024

#: Words of 12 characters or more with a digit.
CODE_WORD = r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{12,}+"

#: Beginnings of access keys by which their issuers mark them.
KEY_PREFIXES = ["AKIA", "ASIA", "AIza", "ghp_", "gho_", "ghs_", "glpat-", "sk-", "sk_live_",
                "xoxb-", "xoxp-", "SG.", "npm_", "hf_"]

#: Words that announce a credential.
CREDENTIAL_WORDS = ["password", "passwd", "pwd", "passphrase", "token", "secret", "apikey",
                    "api_key", "access_key", "credential", "bearer"]

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``: their ``start`` and ``end`` in characters, their ``value``
    and the 24 characters ``before`` them."""
    def places(parts: Column) -> Column:
        ends = running(F.transform(parts, F.length), lambda a, b: a + b)
        return bind(ends, lambda ends: F.filter(F.transform(parts, lambda part, i: F.when(
            i % 2 == 1, F.struct(
                F.get(ends, i - 1).alias("start"), F.get(ends, i).alias("end"),
                part.alias("value"), F.right(F.get(parts, i - 1), F.lit(24)).alias("before")))),
            F.isnotnull))

    return bind(cut_at_matches(text, pattern), places)


def _apart_from(spans: Column, others: Column) -> Column:
    """``spans`` that overlap none of ``others``; both have ``kind``, ``start`` and ``end``."""
    def marked(spans: Column, own: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"),
            F.lit(own).alias("own")))

    def filtered(every: Column) -> Column:
        # The furthest end of the others so far, and the next of their starts from behind.
        ends = running(F.transform(every, lambda s: F.when(s["own"], -1).otherwise(s["end"])),
                       F.greatest)
        starts = F.reverse(running(F.reverse(F.transform(every, lambda s: F.when(
            ~s["own"], s["start"]))), F.least))
        return bind(F.struct(ends.alias("ends"), starts.alias("starts")), lambda far: F.filter(
            every, lambda s, i: s["own"] & (F.get(far["ends"], i) <= s["start"])
            & (F.coalesce(F.get(far["starts"], i), s["end"]) >= s["end"])))

    kept = bind(F.array_sort(F.concat(marked(spans, True), marked(others, False))), filtered)
    return F.transform(kept, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _evidence(word: Column) -> list[Column]:
    """What speaks for a code word being a credential: three votes, then three traits."""
    value, before = word["value"], F.lower(word["before"])
    return [
        # Format: an upper-case key of 16 to 40 characters, or 32 or more hexadecimal digits.
        value.rlike(r"^(?:[A-Z0-9]{16,40}|[0-9a-f]{32,}|[0-9A-F]{32,})$")
        & value.rlike("[A-Za-z]"),
        # Gazetteer: an issuer's prefix, or a credential's name right before.
        reduce(lambda a, b: a | b, [value.startswith(p) for p in KEY_PREFIXES])
        | before.rlike(rf"(?:{'|'.join(CREDENTIAL_WORDS)})[^a-z0-9]*$"),
        # Context: assigned or quoted.
        before.rlike("[=:]\\s*[\"']?$") | before.rlike("[\"']$"),
        # Traits: letters and digits that alternate often, great length, no separators.
        value.rlike(r"(?:[0-9]+[A-Za-z]+){3}"),
        F.length(value) >= 24,
        ~value.rlike("[_+/-]"),
    ]


VOTES = 3


def _code_words(text: Column) -> Column:
    """Code-like words with at least one letter, and the evidence on each as bits."""
    def weigh(word: Column) -> Column:
        bits = reduce(lambda a, b: a + b, [
            F.when(flag, 1 << i).otherwise(0) for i, flag in enumerate(_evidence(word))])
        return F.struct(word["start"].alias("start"), word["end"].alias("end"),
                        bits.alias("bits"))

    words = F.filter(_matches(text, CODE_WORD), lambda w: w["value"].rlike("[A-Za-z]"))
    return F.transform(words, weigh)


@dataclass
class SecretModel:
    """``accepted`` evidence patterns, and each labeler's estimated rates of voting for
    credentials and for other words."""

    accepted: list[int]
    hit_rates: list[float]
    false_rates: list[float]


def _clean(text: Column) -> Column:
    """``text`` without nulls and without the mark, in whose place stands the next character."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit(MARK), F.lit("\x02"))


def fit_secret_model(docs: DataFrame, steps: int = 200) -> SecretModel:
    """Learn from all of ``docs``, without labels, which evidence marks a credential.

    Only the number of words with each pattern of evidence leaves the executors; there are at
    most 64 patterns. Without code-like words, no pattern is accepted.
    """
    text = _clean(F.col("text"))
    rows = (docs.select(F.explode(F.when(text.rlike("[0-9]"), _code_words(text))).alias("w"))
            .groupBy(F.col("w.bits").alias("bits")).count().orderBy("bits").collect())
    if not rows:
        return SecretModel([], [], [])
    # An imagined word without any evidence shows what an ordinary word is like, even in a
    # corpus whose only code-like words are credentials.
    bits = np.array([r[0] for r in rows] + [0])
    counts = np.array([r[1] for r in rows] + [1], float)
    flags = (bits[:, None] >> np.arange(VOTES + 3) & 1).astype(float)
    votes = flags[:, :VOTES]
    share, hit, false = 0.5, np.full(VOTES, 0.8), np.full(VOTES, 0.1)
    for _ in range(steps):
        yes = share * np.prod(np.where(votes, hit, 1 - hit), axis=1)
        no = (1 - share) * np.prod(np.where(votes, false, 1 - false), axis=1)
        belief = yes / (yes + no)
        mass, rest = counts @ belief, counts @ (1 - belief)
        # One imagined word for and against keeps rates off 0 and 1.
        share = (mass + 1) / (mass + rest + 2)
        hit = ((counts * belief) @ votes + 1.6) / (mass + 2)
        false = ((counts * (1 - belief)) @ votes + 0.2) / (rest + 2)
    design = np.column_stack([np.ones(len(flags)), flags])
    weights = np.zeros(design.shape[1])
    scale = counts / counts.sum()
    for _ in range(4000):
        gap = belief - 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        weights += 2.0 * (design.T @ (scale * gap) - 1e-5 * weights)
    every = np.arange(1 << (VOTES + 3))
    scores = np.column_stack([np.ones(len(every)), every[:, None] >> np.arange(VOTES + 3) & 1])
    return SecretModel(every[scores @ weights > 0].tolist(), hit.tolist(), false.tolist())


def personal_spans(text: Column, model: SecretModel) -> Column:
    """Spans of personal data as structs of ``kind``, ``start`` and ``end`` (exclusive).

    Places count characters from 0. Spans are ordered by kind (email, ip, card, phone,
    secret) and then by place; those of different kinds may overlap, but no secret overlaps
    another kind. A null text has none.
    """
    text = _clean(text)
    needed = {"email": text.contains("@"), "phone": text.contains("+")}

    def labelled(kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    has_digit = text.rlike("[0-9]")

    def spans_of(kind: str, pattern: str) -> Column:
        valid = F.filter(_matches(text, pattern), lambda s: _valid(kind, s["value"]))
        return F.when(needed.get(kind, has_digit), labelled(kind, valid)).otherwise(none)

    base = F.concat(*[spans_of(kind, pattern) for kind, pattern in PATTERNS.items()])
    if not model.accepted:
        return base
    secrets = F.when(has_digit, labelled("secret", F.filter(
        _code_words(text), lambda w: w["bits"].isin(model.accepted)))).otherwise(none)
    return bind(F.struct(base.alias("base"), secrets.alias("secrets")), lambda x: F.when(
        F.size(x["secrets"]) > 0, F.concat(x["base"], _apart_from(x["secrets"], x["base"])))
        .otherwise(x["base"]))


def find_personal_data(docs: DataFrame, model: SecretModel | None = None) -> DataFrame:
    """``doc_id`` and the ``spans`` of personal data (see :func:`personal_spans`) per row."""
    model = model or fit_secret_model(docs)
    return docs.select("doc_id", personal_spans(F.col("text"), model).alias("spans"))


def redact_personal_data(docs: DataFrame, model: SecretModel | None = None) -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets, such as ``[EMAIL]``.

    Overlapping spans become one replacement, named after the first. All rows and columns
    stay; texts without personal data stay as they are, null included.
    """
    model = model or fit_secret_model(docs)
    spans = F.array_sort(F.transform("_spans", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def between(pages: Column, start: Column, end: Column) -> Column:
        """Characters of the text; cut out of its pages, this takes no longer far behind."""
        first = F.floor(start / PAGE).cast("int")
        near = F.slice(pages, first + 1, F.floor(end / PAGE).cast("int") - first + 1)
        return F.substring(F.array_join(near, ""), start - first * PAGE + 1, end - start)

    def written(pages: Column, done: Column, span: Column) -> Column:
        return F.when(span["start"] < done, "").otherwise(F.concat(
            between(pages, done, span["start"]), F.lit("["), F.upper(span["kind"]), F.lit("]")))

    def replaced(x: Column) -> Column:
        ends = running(F.transform(x["spans"], lambda s: s["end"]), F.greatest)
        return bind(ends, lambda ends: F.concat(
            F.array_join(F.transform(x["spans"], lambda s, i: written(
                x["pages"], F.coalesce(F.get(ends, i - 1), F.lit(0)), s)), ""),
            between(x["pages"], F.element_at(ends, -1), F.length("text"))))

    pages = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0))
    marked = docs.withColumn("_spans", personal_spans(F.col("text"), model))
    return marked.withColumn("text", F.when(
        F.size("_spans") > 0, bind(F.struct(spans.alias("spans"), pages.alias("pages")),
                                  replaced))
        .otherwise(F.col("text"))).select(*docs.columns)
