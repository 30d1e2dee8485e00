"""Find personal data by letting several weak labelers vote, without labelled examples.

E-mail addresses, IP addresses, payment cards and phone numbers in their strict forms are always
reported. Other candidates (secrets, names after a title, capitalised word pairs, spelled-out
addresses, local phone and identity numbers, near misses of the strict forms) are judged by four
labelers, each of which votes for, against or abstains: the form itself (pattern), lists of given names
and surnames in which the span is looked up (gazetteer), cue words before it and the characters around
it (context). Expectation-maximisation over the counts of all vote patterns
estimates how reliable each labeler is; the resulting probabilities train a logistic classifier on
span features, and it decides which candidates are reported.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .storage import stored
from .words import over_texts

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("secret", "name", "spelled_email", "local_phone", "identity_number", "number", "full_name")

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

CANDIDATES = {
    "secret": re.compile(r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{20,}+"),
    "name": re.compile(r"\b(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Sra?|Mme)\.? [A-Z][a-z]+(?: [A-Z][a-z]+)?"),
    "spelled_email": re.compile(r"(?<![\w.])[\w.]{1,64}+ ?[\[(]at[\])] ?[\w-]{1,64}+(?: ?[\[(]dot[\])] ?[\w-]{1,64}+)+"),
    "local_phone": re.compile(r"(?<![0-9+(-])\(?[0-9]{3}\)?[ .-][0-9]{3}[.-][0-9]{4}(?![0-9-])"),
    "identity_number": re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
}
CAPITALISED = re.compile(r"\b[A-Z][a-z]+(?: [A-Z][a-z]+)+\b")
#: Common given names and surnames of several languages.
GIVEN_NAMES = frozenset("""
    Ahmed Alexander Alice Amelia Ana Andrea Andrew Anna Anne Anthony Antonio Barbara Benjamin Brian Carlos Carmen Caroline
    Catherine Charles Charlotte Chloe Christine Christopher Claire Claudia Daniel David Deborah Diego Elena Elizabeth Emily
    Emma Eric Eva Fatima Felix Francisco Frank George Hannah Hans Helen Henry Isabel Jack Jacques James Jan Jane Javier Jean
    Jennifer Jessica John Jorge Jose Joseph Juan Julia Karen Karl Katharina Kevin Klaus Laura Lena Linda Lisa Louis Lucas
    Lucia Luis Lukas Manuel Margaret Maria Marie Mark Martin Mary Matthew Michael Miguel Mohammed Nancy Nicolas Nina Oliver
    Olivia Pablo Patricia Paul Pedro Peter Philippe Pierre Rachel Richard Robert Samuel Sandra Sarah Sofia Sophie Stefan
    Stephen Susan Thomas Ursula Victor William Wolfgang""".split())
SURNAMES = frozenset("""
    Adams Ali Allen Alvarez Anderson Bailey Baker Bauer Becker Bell Bernard Brown Campbell Carter Castro Chen Clark Collins
    Cook Cooper Davis Diaz Dubois Durand Edwards Evans Fernandez Fischer Garcia Gomez Gonzalez Green Hall Harris Hernandez
    Hill Hoffmann Hughes Jackson Johnson Jones Khan Kim King Klein Koch Lambert Laurent Lee Lefebvre Leroy Lewis Lopez Martin
    Martinez Meyer Miller Mitchell Moore Moreau Moreno Morgan Morris Mueller Murphy Navarro Nguyen Parker Patel Perez Petit
    Phillips Ramirez Ramos Richter Rivera Roberts Robinson Rodriguez Romero Roux Ruiz Sanchez Schmidt Schneider Schroeder
    Schulz Schwarz Scott Simon Singh Smith Stewart Taylor Thomas Thompson Torres Turner Vazquez Wagner Walker Wang Watson
    Weber White Williams Wilson Wolf Wood Wright Young Zimmermann""".split())
#: Words that, shortly before a span, speak for or against personal data.
SPEAKS_FOR = re.compile(r"\b(?:token|secret|password|passwd|api[_ -]?key|key|phone|tel|call|mobile|fax|mail|contact|"
                        r"card|ssn|passport|born|name|dear)\b", re.I)
SPEAKS_AGAINST = re.compile(r"\b(?:version|isbn|issn|doi|page|figure|table|chapter|order|invoice|commit|sha|md5|"
                            r"checksum|http|https|www)\b", re.I)
VIEW = 24


def luhn(digits: str) -> bool:
    """Check-digit rule of payment cards."""
    values = [int(d) for d in digits]
    return (sum(values[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in values[-2::-2])) % 10 == 0


def emails(text: str):
    """Spans of ``mailbox@domain.tld``, leftmost first; found from each ``@`` in linear time."""
    end, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > end and (text[begin - 1] in "._%+-" or (text[begin - 1].isascii() and text[begin - 1].isalnum())):
            begin -= 1
        match = DOMAIN.match(text, at) if begin < at else None
        if match:
            end = match.end()
            yield begin, end
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """Strict matches as (start, kind, end), and digit runs that have a card's length but fail its check."""
    found = [(a, 0, b) for a, b in emails(text)]
    misses = []
    for m in ADDRESS.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19:
                if luhn(digits):
                    found.append((m.start(), 2, m.end()))
                else:
                    misses.append(m.span())
    for m in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found), misses


def pattern_vote(kind: str, span: str) -> int:
    """Does the span itself look like personal data?"""
    if kind == "full_name":  # many word pairs are capitalised, so this alone says little
        return -1 if len(set(span.split())) == 1 else 0
    if kind == "secret":
        mixed = any(c.isdigit() for c in span) and any(c.isalpha() for c in span)
        return 1 if mixed and len(set(span)) >= 10 else -1
    return -1 if kind == "number" else 1


def full_names(text: str):
    """Spans of two capitalised words; in a longer run, the two that begin with a listed given name."""
    for run in CAPITALISED.finditer(text):
        words = list(re.finditer("[A-Za-z]+", run[0]))
        first = next((i for i, w in enumerate(words[:-1]) if w[0] in GIVEN_NAMES), 0)
        yield run.start() + words[first].start(), run.start() + words[first + 1].end()


def list_vote(kind: str, span: str) -> int:
    """Are the words of a name in the lists of names? Other kinds have no list."""
    if kind == "full_name":
        given, surname = span.split()
        return (given in GIVEN_NAMES) + (surname in SURNAMES) - 1
    return int(kind == "name" and any(w in GIVEN_NAMES or w in SURNAMES for w in span.split()[1:]))


def word_vote(before: str) -> int:
    """Do listed words shortly before the span speak for or against it?"""
    return bool(SPEAKS_FOR.search(before)) - bool(SPEAKS_AGAINST.search(before))


def context_vote(before: str, after: str) -> int:
    """Is the span given as a value (``x = "..."``, ``x: ...``), or part of a path or larger word?"""
    if re.search(r"[=:]\s*[\"']?\Z", before):
        return 1
    return -1 if before[-1:] in tuple("/#&?.") or after[:1] in tuple("/\\") else 0


def features(kind: str, span: str, before: str, after: str) -> str:
    """The classifier's view of a span: a few coarse classes."""
    digits = sum(map(str.isdigit, span)) / len(span)
    return ",".join((kind, f"length{min(len(span) // 8, 6)}", f"digits{int(digits * 3.99)}",
                     "quoted" if before[-1:] in tuple("\"'") else "bare",
                     f"word{word_vote(before)}", "value" if context_vote(before, after) > 0 else "text",
                     f"listed{list_vote(kind, span)}"))


def candidates(text: str, base: list, misses: list) -> list[dict]:
    """Further spans that may be personal data, apart from the strict matches and each other."""
    found = [(m.start(), m.end(), kind) for kind, pattern in CANDIDATES.items() for m in pattern.finditer(text)]
    found += [(a, b, "number") for a, b in misses]
    found += [(a, b, "full_name") for a, b in full_names(text)]
    taken = [(a, b) for a, _, b in base]
    out, end, i = [], 0, 0
    for a, b, kind in sorted(found, key=lambda x: (x[0], -x[1], ADDED_KINDS.index(x[2]))):
        while i < len(taken) and taken[i][1] <= a:
            i += 1
        if a < end or (i < len(taken) and taken[i][0] < b):
            continue
        end = b
        before, after, span = text[max(0, a - VIEW):a], text[b:b + 2], text[a:b]
        votes = (pattern_vote(kind, span), list_vote(kind, span), word_vote(before), context_vote(before, after))
        out.append({"kind": kind, "start": a, "end": b, "votes": ",".join(map(str, votes)),
                    "features": features(kind, span, before, after)})
    return out


def reliabilities(votes: np.ndarray, kind: np.ndarray, count: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that each vote pattern marks personal data, by expectation-maximisation.

    Each labeler has one rate of right votes on true spans and one on false ones; abstentions say
    nothing. Rates start at 0.8 and are smoothed, so that a labeler that never votes stays there.
    """
    right = np.full((2, votes.shape[1]), 0.8)
    share = np.full(kind.max() + 1, 0.5)
    p = np.zeros(len(votes))
    for _ in range(rounds):
        true = np.where(votes > 0, right[1], np.where(votes < 0, 1 - right[1], 1.0)).prod(axis=1) * share[kind]
        false = np.where(votes < 0, right[0], np.where(votes > 0, 1 - right[0], 1.0)).prod(axis=1) * (1 - share[kind])
        p = true / (true + false)
        for side, weight in ((1, p * count), (0, (1 - p) * count)):
            hit = (votes > 0) if side else (votes < 0)
            right[side] = (weight @ hit + 8) / (weight @ (votes != 0) + 10)
        right = np.clip(right, 0.55, 0.99)
        share = (np.bincount(kind, p * count) + 1) / (np.bincount(kind, count) + 2)
    return p


def accepted_patterns(rows: list, threshold: float = 0.5) -> list[str]:
    """Feature patterns that the classifier takes for personal data.

    ``rows`` holds the count of every (kind, votes, features) pattern, a few hundred at most.
    """
    if not rows:
        return []
    votes = np.array([[int(v) for v in r.votes.split(",")] for r in rows])
    kind = np.array([ADDED_KINDS.index(r.kind) for r in rows])
    count = np.array([r.n for r in rows], float)
    p = reliabilities(votes, kind, count)
    names = sorted({x for r in rows for x in r.features.split(",")})
    x = np.array([[f in r.features.split(",") for f in names] for r in rows], float)
    theta = np.zeros(len(names))
    for _ in range(60):  # Newton steps; the penalty keeps rare features near zero
        q = 1 / (1 + np.exp(-x @ theta))
        slope = x.T @ (count * (p - q)) - theta
        hessian = (x.T * (count * q * (1 - q))) @ x + np.eye(len(names))
        theta += np.clip(np.linalg.solve(hessian, slope), -2, 2)
    q = 1 / (1 + np.exp(-x @ theta))
    return sorted({r.features for r, value in zip(rows, q) if value >= threshold})


FOUND = ("id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
         "base array<struct<start:int,rank:int,span:string>>, "
         "others array<struct<kind:string,start:int,end:int,votes:string,features:string>>")


def _scan(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = []
    for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
        text = text or ""
        base, misses = base_spans(text)
        n = Counter(k for _, k, _ in base)
        spans = [{"start": a, "rank": k, "span": f"{BASE_KINDS[k]}:{a}:{b}"} for a, k, b in base]
        rows.append({"id": doc, **{f"n_{name}": n[k] for k, name in enumerate(BASE_KINDS)},
                     "base_sha256": sha256(",".join(s["span"] for s in spans).encode()).hexdigest(),
                     "base": spans, "others": candidates(text, base, misses)})
    return pa.RecordBatch.from_pylist(rows, schema=SCHEMA)


SCHEMA = pa.schema([
    ("id", pa.int64()), *((f"n_{k}", pa.int64()) for k in BASE_KINDS), ("base_sha256", pa.string()),
    ("base", pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("span", pa.string())]))),
    ("others", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("votes", pa.string()), ("features", pa.string())])))])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: counts and a digest of the strict matches, and all reported spans.

    ``spans`` lists ``kind:start:end`` (code points, end exclusive) by start, then kind, joined by
    commas; ``n_added`` counts those the classifier added. Null texts count as empty and give an
    empty list. Repeated rows get equal results, and further columns are ignored.
    """
    ship_package(docs.sparkSession)
    found = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                   .mapInArrow(over_texts(_scan), FOUND), "personal-data")
    # Patterns are combinations of a few classes, so their number does not grow with the data.
    patterns = (found.select(F.explode("others").alias("o"))
                .groupBy("o.kind", "o.votes", "o.features").agg(F.count("*").alias("n"))
                .orderBy("kind", "votes", "features").collect())
    accepted = accepted_patterns(patterns)
    rank = F.array(*[F.lit(k) for k in ADDED_KINDS])
    added = F.transform(
        F.filter("others", lambda o: o["features"].isin(accepted) if accepted else F.lit(False)),
        lambda o: F.struct(o["start"].alias("start"),
                           (F.array_position(rank, o["kind"]) + len(BASE_KINDS)).cast("int").alias("rank"),
                           F.concat_ws(":", o["kind"], o["start"].cast("string"), o["end"].cast("string")).alias("span")))
    return (found.withColumn("added", added)
            .withColumn("spans", F.concat_ws(",", F.array_sort(F.concat("base", "added"))["span"]))
            .select(F.col("id").alias(id_col), *(f"n_{k}" for k in BASE_KINDS), "base_sha256", "spans",
                    F.size("added").cast("long").alias("n_added")))
