"""Find personal data in texts: fixed formats, and further identifiers judged by weak supervision.

Mail and network addresses, payment cards and phone numbers have strict formats and always count. For other strings that
may identify someone (account numbers, access tokens, local phone numbers, spelled-out addresses) there are no labels.
Several labelers vote on each: its format, a gazetteer of words that introduce such data, and its context.
Expectation-maximisation estimates how reliable each labeler is from how they agree, and the resulting chances train a
classifier of spans.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.recurrent import fit, sigmoid
from larder.llm.samples import score_documents, smallest_hashes
from larder.llm.words import text_slices
from larder.sources.files import read_table

Span = tuple[str, int, int]

FIXED_KINDS = ("email", "ip", "card", "phone")
FURTHER_KINDS = ("account", "secret", "local_phone", "national_id", "written_email")
SAMPLE_DOCUMENTS = 3000
LEAST_CHANCE = 0.5

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+)+")
_PART = re.compile(r"[0-9]+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_FURTHER = {
    "account": re.compile(r"(?<![0-9A-Za-z.])[0-9](?:[ -]?[0-9]){11,33}(?![0-9A-Za-z])"),
    "secret": re.compile(r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*[0-9])(?=[0-9_+/-]*[A-Za-z])[A-Za-z0-9_+/-]{24,}"),
    "local_phone": re.compile(r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])"),
    "national_id": re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
    "written_email": re.compile(r"\b[A-Za-z0-9._%+-]{1,64} ?[\[(]at[\])] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]{1,63})+", re.I),
}
_STRICT = {
    "account": re.compile(r"[0-9]{4}(?: [0-9]{4}){2,7}(?: [0-9]{1,4})?"), "secret": re.compile(r"[0-9a-fA-F]{32,}"),
    "local_phone": re.compile(r"\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}"),
    "national_id": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
    "written_email": re.compile(r".*[\[(](?:at)[\])].*(?:[\[(]dot[\])] ?|\.)(?:com|edu|gov|info|net|org|[a-z]{2})", re.I),
}
#: Formats that only look like personal data: book numbers, lists of years, and paths or names made of words.
_HARMLESS = {
    "account": re.compile(r"97[89](?:[ -]?[0-9]){10}|(?:1[5-9]|20)[0-9]{2}(?:[ -](?:1[5-9]|20)[0-9]{2})+"),
    "secret": re.compile(r"(?=.*[/_-])(?:[A-Za-z]+[0-9]{0,4}|[0-9]{1,8})(?:[/_+-]+(?:[A-Za-z]+[0-9]{0,4}|[0-9]{1,8}))*[/_+-]*"),
}
#: Words that introduce personal data.
GAZETTEER = frozenset("account api card cell contact credit email fax iban id key login mail mobile passport password "
                      "passwd phone pin pwd secret social ssn tel telephone token user".split())
#: Words that introduce other numbers and names.
OTHER_WORDS = frozenset("article chapter doi ean edition figure http https isbn issn page pages part section serial version "
                        "volume www year years".split())
_UNITS = re.compile(r"\s*(?:%|€|\$|kg|km|mm|cm|ml|mb|gb)\b", re.I)
YES, ABSTAIN, NO = 1.0, 0.0, -1.0
LABELERS = 4
#: Least and most that one vote may count: the log of how much likelier it is if it is right.
TRUST = (np.log(3), np.log(50))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost mail addresses: around each @, the characters that may stand before and the domain after it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Network addresses: runs of dotted numbers, taken four at a time."""
    for run in _DOTTED.finditer(text):
        parts = list(_PART.finditer(text, run.start(), run.end()))
        for k in range(0, len(parts) - 3, 4):
            if all(len(number := p[0].lstrip("0")) <= 3 and int(number or 0) <= 255 for p in parts[k : k + 4]):
                yield parts[k].start(), parts[k + 3].end()


def passes_luhn(digits: str) -> bool:
    """Whether the last digit fits the others, as on payment cards."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def fixed_spans(text: str) -> list[Span]:
    """Spans of the strict formats, by kind, then start."""
    count = lambda found: sum(c.isdigit() for c in found)
    cards = ((m.start(), m.end()) for m in _DIGITS.finditer(text)
             if 13 <= count(m[0]) <= 19 and passes_luhn(m[0].replace(" ", "").replace("-", "")))
    phones = ((m.start(), m.end()) for m in _PHONE.finditer(text) if 9 <= count(m[0]) <= 15)
    found = zip(FIXED_KINDS, (emails(text), addresses(text), cards, phones))
    return [(kind, *span) for kind, spans in found for span in spans]


def candidates(text: str, fixed: list[Span]) -> list[Span]:
    """Strings that may be further identifiers and touch no span of the strict formats nor each other."""
    taken, found = [span[1:] for span in fixed], []
    for kind, pattern in _FURTHER.items():
        for m in pattern.finditer(text):
            if all(m.end() <= a or b <= m.start() for a, b in taken):
                taken.append(m.span())
                found.append((kind, *m.span()))
    return found


def _vote(personal: object, other: object) -> float:
    return NO if other else YES if personal else ABSTAIN


def votes(text: str, span: Span) -> list[float]:
    """One vote for each labeler: its format, words before it, what it is joined to, and its variety of characters."""
    kind, start, end = span
    found, before = text[start:end], text[max(0, start - 80) : start]
    words = set(re.findall(r"[a-z]+", before.lower())[-4:])
    joined = re.split(r"\s", before)[-1]
    assigned = before.rstrip(" \"'")[-1:] in ("=", ":")
    turns = len(re.findall(r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])", found))
    variety = len(set(found) - set(" -()"))
    return [_vote(_STRICT[kind].fullmatch(found), kind in _HARMLESS and _HARMLESS[kind].fullmatch(found)),
            _vote(words & GAZETTEER, words & OTHER_WORDS and not words & GAZETTEER),
            _vote(assigned, not assigned and ("/" in joined or "www." in joined or _UNITS.match(text, end))),
            _vote(kind == "secret" and turns >= 6, turns < 3 if kind == "secret" else variety < 4 and kind != "written_email")]


def _features(text: str, span: Span) -> list[float]:
    ballot, found = votes(text, span), text[span[1] : span[2]]
    return [*(float(v == YES) for v in ballot), *(float(v == NO) for v in ballot), len(set(found)) / 16 - 0.5, 1.0]


def agreed_chances(ballots: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """The chance that each row is positive, by expectation-maximisation over independent labelers, which may abstain.

    It begins with the majority of votes, where a row without votes counts as unlikely. A vote counts by how much
    more often its labeler casts it in one class than in the other, and always for the side it names, so the two classes
    cannot change places. Also returns the weight of each labeler's yes, of its
    no, and that of no vote at all.
    """
    yes, no = ballots == YES, ballots == NO
    chance = sigmoid(3 * ballots.sum(axis=1) - 1)
    for _ in range(rounds):
        prior = np.clip(chance.mean(), 0.05, 0.3)
        rate = lambda share, vote: (share @ vote + 1) / (share.sum() + 4)
        weights = np.concatenate([np.clip(np.log(rate(chance, yes) / rate(1 - chance, yes)), *TRUST),
                                  -np.clip(np.log(rate(1 - chance, no) / rate(chance, no)), *TRUST), [np.log(prior / (1 - prior))]])
        chance = sigmoid(yes @ weights[:LABELERS] + no @ weights[LABELERS:-1] + weights[-1])
    return chance, weights


class SpanClassifier:
    """A logistic classifier of candidate spans, trained on the chances that the labelers' votes give.

    It begins with the labelers' weights and is drawn back to them, so votes that the texts hardly show keep their
    estimated meaning.
    """

    def __init__(self, texts: list[str]):
        rows = [(votes(t, s), _features(t, s)) for t in texts for s in candidates(t, fixed_spans(t))]
        ballots = np.array([v for v, _ in rows] or np.zeros((0, LABELERS)))
        chance, weights = agreed_chances(ballots if len(ballots) else np.zeros((1, LABELERS)))
        start = np.array([*weights[:-1], 0.0, weights[-1]], np.float32)
        self.weights = {"w": start.copy()}
        if rows:
            x = np.array([f for _, f in rows], np.float32)
            pull = lambda w: 0.1 * (w - start)
            fit(self.weights, lambda w: {"w": x.T @ (sigmoid(x @ w["w"]) - chance) / len(x) + pull(w["w"])}, steps=100, rate=0.01, decay=0.0)

    def spans(self, text: str, fixed: list[Span]) -> list[Span]:
        """Candidates that are likely personal data, by kind, then start."""
        found = candidates(text, fixed)
        if not found:
            return []
        chance = sigmoid(np.array([_features(text, s) for s in found]) @ self.weights["w"])
        return [s for s, c in zip(found, chance) if c > LEAST_CHANCE]


def _sample(documents: DataFrame, size: int) -> list[str]:
    rows = documents.filter(F.col("text").rlike("[0-9@]")).select("doc_id", "text")
    return [row.text for row in smallest_hashes(rows, size).toLocalIterator()]


def _searcher(documents: DataFrame, sample: int) -> Callable[[pa.Array], Iterator[tuple[str, list[Span], list[Span]]]]:
    """Fit the classifier; the result gives every text with its strict and its further spans."""
    model = documents.sparkSession.sparkContext.broadcast(SpanClassifier(_sample(documents, sample)))

    def search(texts: pa.Array) -> Iterator[tuple[str, list[Span], list[Span]]]:
        worth = pc.match_substring_regex(texts, "[0-9@]|(?i:[(\\[]at[)\\]])")
        for text, some in zip(texts.to_pylist(), worth.to_pylist()):
            fixed = fixed_spans(text) if some else []
            yield text, fixed, model.value.spans(text, fixed) if some else []

    return search


def find_personal_data(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Each document's doc_id, and its spans as arrays of (kind, start, end): ``fixed`` and ``further``.

    ``documents`` has ``doc_id`` and ``text``; further columns are ignored. Positions count characters, end exclusive.
    Null and empty texts have no spans. At most ``sample`` texts that hold a digit or @ are read to fit the classifier;
    every text is searched whole.
    """
    search = _searcher(documents, sample)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    rows = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]

    def columns(texts: pa.Array) -> list[pa.Array]:
        found = [(rows(fixed), rows(further)) for _, fixed, further in search(texts)]
        return [pa.array([spans[k] for spans in found], span) for k in (0, 1)]

    kind = "array<struct<kind string, start bigint, end bigint>>"
    return score_documents(documents, columns, [("fixed", kind), ("further", kind)])


def joined_spans(spans: Column | str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts and positions of the strict formats, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, FIXED_KINDS), F.sha2(joined_spans("fixed"), 256).alias("base_sha256"),
        joined_spans(F.concat("fixed", "further")).alias("spans"))


def masked(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    parts, done = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def mask_personal_data(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """The documents with their personal data masked, in one pass and without a shuffle.

    All rows and columns stay, repeated ones too; ``n_chars``, if there, follows the new text. A null text stays null.
    """
    search = _searcher(documents, sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(batch.column("text")):
                part = batch.slice(at, len(texts))
                old, names = part.column("text"), part.schema.names
                new = pa.array([masked(text, fixed + further) for text, fixed, further in search(texts)], old.type)
                new = pc.if_else(old.is_null(), pa.scalar(None, old.type), new)
                part = part.set_column(names.index("text"), "text", new)
                if "n_chars" in names:
                    lengths = pc.utf8_length(new).cast(part.column("n_chars").type)
                    part = part.set_column(names.index("n_chars"), "n_chars", lengths)
                yield part

    return documents.mapInArrow(run, documents.schema)
