"""Personal data in texts: strict patterns, extended by a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  The random field then
labels the document's other identifier-like tokens.  Neighbouring tokens share potentials, and
so do distant tokens that repeat or resemble each other, so loopy message passing carries the
label of a known number to its other spellings in the same document.

The field's weights are learned by pseudo-likelihood: each token's label, given its shape and
the labels of its neighbours, on a bounded sample of documents labelled by the patterns.  The
sample's phone and card numbers are also learned in spellings that the patterns miss, so the
field finds such numbers in documents where no pattern matches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.sources.tables import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
#: Documents the field is fitted on at most; every document is searched.
SAMPLE_DOCUMENTS = 4_000
#: Least probability at which the field adds a span.
ADD_FROM = 0.9
ROUNDS = 12

SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, so the look-behinds only save time on long runs.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
MARK = re.compile(r"[0-9@]")
SPACE = re.compile(r"\s")
#: A phone number as written without its country code.
LOCAL_NUMBER = re.compile(r"(?<![0-9])[0-9]{3}(?:\) ?|[-. ])[0-9]{3}[-.][0-9]{4}(?![0-9])")
#: Spellings of phone numbers (of their last ten digits) and of card numbers that no pattern matches.
RESPELLINGS = (
    (r"(\1) \2-\3", "."),
    (r"(\1)\2-\3", "/"),
    (r"\1-\2-\3", "_"),
    (r"\1.\2.\3", "."),
    (r"\1 \2-\3", "/"),
)
EDGES = "\"'.,;:!?[]{}<>*$%&#|="

Span = tuple[int, int, int]  # start, index in KINDS, end


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Spans of the patterns alone, by start, then kind."""
    out = [(s, 0, e) for s, e in _emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := NOT_DIGIT.sub("", m[0])) <= 19 and _passes_luhn(d):
            out.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


def _tokens(text: str) -> list[tuple[int, int]]:
    """Words with a digit or an at sign, without the punctuation around them.

    A phone number stays whole where a space follows its area code.
    """
    out, done = [], 0
    while m := MARK.search(text, done):
        begin = max(text.rfind(c, done, m.start()) for c in " \n\t\r") + 1 or done
        number = LOCAL_NUMBER.match(text, m.start())
        end = s.start() if (s := SPACE.search(text, number.end() if number else m.start())) else len(text)
        word = text[begin:end]
        left = len(word) - len(word.lstrip(EDGES))
        out.append((begin + left, begin + max(left + 1, len(word.rstrip(EDGES)))))
        done = end
    return out


def _shape(word: str) -> list[float]:
    digits, letters = sum(map(str.isdigit, word)), sum(map(str.isalpha, word))
    return [
        float(x)
        for x in (
            "@" in word,
            digits >= 3,
            digits >= 5,
            digits >= 7,
            digits >= 10,
            digits >= 14,
            word.count(".") == 3,
            word[0] == "+",
            "(" in word,
            "-" in word,
            letters > 0,
            letters > digits,
            len(word) > 20,
            LOCAL_NUMBER.search(word) is not None,
        )
    ]


def _links(text: str, tokens: list[tuple[int, int]]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Pairs of neighbouring tokens, and of distant ones that repeat or resemble each other.

    Tokens are alike when their letters and digits are equal, or the last seven of at least
    seven digits are.  Each links to the next one like it, so the links grow with the tokens.
    """
    near = [(i, i + 1) for i in range(len(tokens) - 1) if tokens[i + 1][0] - tokens[i][1] <= 2]
    far, last = set(), {}
    for i, (s, e) in enumerate(tokens):
        word = text[s:e].lower()
        keys = ["".join(filter(str.isalnum, word))]
        if len(digits := NOT_DIGIT.sub("", word)) >= 7 and "@" not in word:
            keys.append("#" + digits[-7:])
        for key in keys:
            if len(key) >= 4:
                if key in last:
                    far.add((last[key], i))
                last[key] = i
    return near, sorted(far - set(near))


def _known(tokens: list[tuple[int, int]], spans: list[Span]) -> np.ndarray:
    """Each token's label by the patterns: 0 for none, else 1 + the kind's index."""
    labels, k = np.zeros(len(tokens), int), 0
    for start, kind, end in spans:
        while k < len(tokens) and tokens[k][1] <= start:
            k += 1
        i = k
        while i < len(tokens) and tokens[i][0] < end:
            labels[i] = labels[i] or kind + 1
            i += 1
    return labels


def _respelled(text: str, spans: list[Span]) -> Iterator[tuple[str, list[Span]]]:
    """``text`` and its spans with all phone and card numbers in each of the other spellings."""
    if not any(KINDS[kind] in ("card", "phone") for _, kind, _ in spans):
        return
    for phone, separator in RESPELLINGS:
        parts, out, done, size = [], [], 0, 0
        for start, kind, end in spans:
            if start < done:
                continue
            word, digits = text[start:end], NOT_DIGIT.sub("", text[start:end])
            if KINDS[kind] == "phone":
                word = re.sub(r"^.*(...)(...)(....)$", phone, digits)
            elif KINDS[kind] == "card":
                word = separator.join(digits[i : i + 4] for i in range(0, len(digits), 4))
            parts += [text[done:start], word]
            size += start - done + len(word)
            out.append((size - len(word), kind, size))
            done = end
        yield "".join([*parts, text[done:]]), out


@dataclass(frozen=True)
class EntityField:
    """Log potentials: of a label given a token's shape, of neighbours' and of alike tokens' labels."""

    bias: np.ndarray
    shape: np.ndarray
    near: np.ndarray
    far: np.ndarray

    def probabilities(self, text: str, tokens: list[tuple[int, int]], known: np.ndarray) -> np.ndarray:
        """Label probabilities of each token by loopy message passing; known labels are held."""
        unary = self.bias + np.array([_shape(text[s:e]) for s, e in tokens]) @ self.shape.T
        unary[known > 0] = -50.0
        unary[known > 0, known[known > 0]] = 0.0
        near, far = _links(text, tokens)
        links = np.array(near + far, int).reshape(-1, 2)
        potential = np.concatenate([np.repeat(self.near[None], len(near), 0), np.repeat(self.far[None], len(far), 0)])
        source = np.concatenate([links[:, 0], links[:, 1]])
        target = np.concatenate([links[:, 1], links[:, 0]])
        potential = np.exp(np.concatenate([potential, potential.transpose(0, 2, 1)]))
        back = np.concatenate([np.arange(len(links)) + len(links), np.arange(len(links))])
        messages = np.zeros((len(source), unary.shape[1]))
        for _ in range(ROUNDS):
            belief = unary.copy()
            np.add.at(belief, target, messages)
            out = belief[source] - messages[back]
            out = np.exp(out - out.max(1, keepdims=True))
            sent = np.log(np.einsum("mi,mij->mj", out, potential))
            messages = (messages + sent - sent.max(1, keepdims=True)) / 2
        belief = unary.copy()
        np.add.at(belief, target, messages)
        belief = np.exp(belief - belief.max(1, keepdims=True))
        return belief / belief.sum(1, keepdims=True)

    def spans(self, text: str) -> list[tuple[int, int, int, bool]]:
        """All spans by start, then kind; the last field tells those of the patterns."""
        base = base_spans(text)
        out = [(*s, True) for s in base]
        if tokens := _tokens(text):
            known = _known(tokens, base)
            if not known.all():
                p = self.probabilities(text, tokens, known)
                best = p.argmax(1)
                added: list[list[int]] = []
                for i in np.flatnonzero((known == 0) & (best > 0) & (p.max(1) >= ADD_FROM)):
                    start, end, kind = *tokens[i], int(best[i]) - 1
                    if added and added[-1][1] == kind and start - added[-1][2] <= 1:
                        added[-1][2] = end
                    else:
                        added.append([start, kind, end])
                out = sorted(out + [(*a, False) for a in added])
        return out


def _text(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"], F.lit(""))


def fit_entity_field(docs: DataFrame, rows: int = SAMPLE_DOCUMENTS) -> EntityField:
    """Learn the field from at most ``rows`` documents with digits or at signs, chosen by id hash.

    Where the sample knows a single label or none, the field is neutral and adds nothing.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    labels = len(KINDS) + 1
    chosen = docs.where(docs["text"].rlike("[0-9@]")).select("doc_id").distinct()
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            labelled = ((text, base_spans(text)) for text in batch["text"])
            for text, spans in (each for pair in labelled for each in (pair, *_respelled(*pair))):
                tokens = _tokens(text)
                known = _known(tokens, spans)
                near, far = _links(text, tokens)
                around = np.zeros((len(tokens), 3, labels))
                for i, j in near:
                    around[j, 0, known[i]] += 1
                    around[i, 1, known[j]] += 1
                for i, j in far:
                    around[j, 2, known[i]] += 1
                    around[i, 2, known[j]] += 1
                out += [(float(y), _shape(text[s:e]) + a.ravel().tolist()) for (s, e), y, a in zip(tokens, known, around)]
            yield pd.DataFrame(out, columns=["label", "x"])

    texts = docs.join(F.broadcast(chosen), "doc_id").select(_text(docs).alias("text"))
    tokens = texts.mapInPandas(examples, "label double, x array<double>").checkpoint()
    d = len(_shape("0"))
    if tokens.select("label").distinct().count() < 2:
        zero = np.zeros((labels, labels))
        return EntityField(np.eye(labels)[0] * 50, np.zeros((labels, d)), zero, zero)
    fit = LogisticRegression(family="multinomial", regParam=0.001, maxIter=60, standardization=False).fit(
        tokens.select("label", array_to_vector("x").alias("features"))
    )
    seen = fit.numClasses
    weights, bias = np.zeros((labels, d + 3 * labels)), np.full(labels, -50.0)
    weights[:seen], bias[:seen] = fit.coefficientMatrix.toArray(), fit.interceptVector.toArray()
    before, after, far = (weights[:, d + k * labels : d + (k + 1) * labels] for k in range(3))
    return EntityField(bias, weights[:, :d], (before.T + after) / 2, (far + far.T) / 2)


def find_personal_data(docs: DataFrame, field: EntityField) -> DataFrame:
    """doc_id and spans (kind, start, end in code points, base) of every row of ``docs``.

    ``base`` tells the patterns' spans from those the field adds.  Null text counts as empty and
    has no spans.  Repeated rows give equal results.  Other columns are ignored; an empty table
    gives no rows.
    """

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [[{"kind": KINDS[k], "start": s, "end": e, "base": b} for s, k, e, b in field.spans(t)] for t in texts],
            dtype="object",
        )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), spans(_text(docs)).alias("spans"))


def redact_personal_data(docs: DataFrame, field: EntityField) -> DataFrame:
    """``docs`` with every span in text replaced by its kind, as in ``[email]``; null text stays null.

    All other columns stay as they are.  Overlapping spans become one, named for the first.
    """

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        def clean(text: str | None) -> str | None:
            if text is None:
                return None
            parts, done = [], 0
            for start, kind, end, _ in field.spans(text):
                if start >= done:
                    parts += [text[done:start], f"[{KINDS[kind]}]"]
                done = max(done, end)
            return "".join([*parts, text[done:]]) if parts else text

        return pd.Series([clean(t) for t in texts], dtype="object")

    return docs.withColumn("text", redacted(docs["text"]))
