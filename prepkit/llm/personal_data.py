"""Personal data and credentials in texts: exact patterns, and a sequence model for the rest."""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prepkit.llm import crf

MAILBOX = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# An address can only begin where a run of digits does.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
DIGIT = re.compile(r"[0-9]")
# What a line or word needs to be tagged; every known form of credential has one of these.
TELLING = re.compile(r"[0-9=]|[A-Za-z]{16}")
KINDS = ("email", "ip", "card", "phone", "secret")
SPANS = "array<struct<kind:string,start:long,end:long>>"

# Forms of credentials that mark training examples: cloud key ids, assigned passwords and
# quoted 40-digit hexadecimal keys.
KNOWN_SECRETS = r"AKIA[0-9A-Z]{16}|password=\S+|\"[0-9a-f]{40}\""
KNOWN = re.compile(KNOWN_SECRETS, re.ASCII)
QUOTES = "\"'.,;"
ALPHABETS = (
    string.ascii_letters + string.digits, string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits,
    string.ascii_letters + string.digits + "_-+/",
)

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def email_spans(text: str) -> Iterator[Span]:
    """A mailbox, ``@`` and a domain with a dot, leftmost first. Each ``@`` is looked at once, so long
    runs of letters take no more time than others."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        mailbox = len(before) - len(before.rstrip(MAILBOX))
        domain = DOMAIN.match(text, at + 1) if mailbox else None
        if domain:
            yield "email", at - mailbox, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 3 or len(digits) == 3 and digits <= "255"


def pattern_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind, by kind and start; a match that fails its
    kind's check is dropped and not tried again."""
    found = list(email_spans(text))
    if not DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(map(_is_byte, m[0].split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def _tagged_words(text: str) -> Iterator[tuple[list[str], list[int]]]:
    """Words and their starts, for each line that may hold a credential."""
    start = 0
    for line in text.split("\n"):
        if TELLING.search(line):
            words = [(m[0], start + m.start()) for m in WORD.finditer(line)]
            yield [w for w, _ in words], [at for _, at in words]
        start += len(line) + 1


def learn(examples: pd.DataFrame) -> crf.Model:
    """Train from rows of ``text`` and ``secrets``, a list of the credentials that occur in it."""
    sequences, tags, known = [], [], crf.WordSlots()
    for text, secrets in zip(examples["text"], examples["secrets"]):
        marked = [(at, at + len(s)) for s in secrets for at in [text.find(s)] if at >= 0]
        for words, starts in _tagged_words(text):
            row = [any(a < at + len(w) and at < b for a, b in marked) for w, at in zip(words, starts)]
            tags.append([(crf.INSIDE if i and row[i - 1] else crf.BEGIN) if hit else crf.OUTSIDE for i, hit in enumerate(row)])
            sequences.append(crf.features(words, known))
    return crf.train(sequences, tags)


def _bare(word: str) -> tuple[int, int]:
    """Where a word starts and ends without quotes around it and marks after the closing one."""
    end = len(word.rstrip(string.punctuation))
    quote = min((at for q in "\"'" if (at := word.find(q, end)) >= 0), default=len(word))
    return len(word) - len(word.lstrip(QUOTES)), len(word[:quote].rstrip(QUOTES))


def secret_spans(model: crf.Model, texts: list[str]) -> list[list[Span]]:
    """Credentials in each text, without quotes around them: those that the model tags, and those
    of a known form that it leaves."""
    found: list[list[Span]] = [[] for _ in texts]
    lines = [(i, words, starts) for i, text in enumerate(texts) for words, starts in _tagged_words(text)]
    known = crf.WordSlots()
    for (i, words, starts), tags in zip(lines, crf.decode(model, [crf.features(words, known) for _, words, _ in lines])):
        for word, at, tag in zip(words, starts, tags.tolist()):
            if tag == crf.INSIDE and found[i] and found[i][-1][2] < at:
                found[i][-1] = (*found[i][-1][:2], at + len(word))
            elif tag != crf.OUTSIDE:
                begin, end = _bare(word)
                if TELLING.search(word, begin, end):
                    found[i].append(("secret", at + begin, at + end))
    for spans, text in zip(found, texts):
        tagged = [(a, b) for _, a, b in spans]
        for m in KNOWN.finditer(text):
            bare = m[0].strip(QUOTES)
            begin = m.start() + m[0].index(bare)
            after = bisect_left(tagged, (begin + len(bare), -1))
            if after == 0 or tagged[after - 1][1] <= begin:
                spans.append(("secret", begin, begin + len(bare)))
        spans.sort(key=lambda s: s[1])
    return found


def all_spans(model: crf.Model, texts: list[str]) -> list[list[Span]]:
    """Pattern matches, then the model's spans that touch none of them."""
    result = []
    for text, extra in zip(texts, secret_spans(model, texts)):
        base = pattern_spans(text)
        taken = sorted((a, b) for _, a, b in base)
        ends = [b for _, b in taken]
        # Matches of different kinds may overlap, so ends are made to rise.
        for i in range(1, len(ends)):
            ends[i] = max(ends[i], ends[i - 1])
        free = lambda a, b: (k := bisect_left(taken, (b, -1))) == 0 or ends[k - 1] <= a
        result.append(base + [s for s in extra if free(s[1], s[2])])
    return result


def vary_credentials(examples: pd.DataFrame, rows: int, seed: int = 1) -> pd.DataFrame:
    """About ``rows`` more examples: lines with credentials, each put in place of a random one with
    or without a short name before it.

    A model that sees them learns how random words look and where they stand, not just the forms
    that are known already.
    """
    marked = examples[examples["secrets"].map(len) > 0]
    pick, made = random.Random(seed), []
    for text, secrets in list(zip(marked["text"], marked["secrets"])) * -(-rows // max(1, len(marked))):
        fresh = []
        for secret in secrets:
            name = "".join(pick.choices(string.ascii_lowercase, k=pick.randint(2, 8))) + pick.choice("=_:-")
            fresh.append(pick.choice(("", name)) + "".join(pick.choices(pick.choice(ALPHABETS), k=pick.randint(16, 48))))
            text = text.replace(secret, fresh[-1], 1)
        made.append((text, fresh))
    return pd.DataFrame(made, columns=["text", "secrets"])


def credential_examples(docs: DataFrame, sample: int = 1000) -> pd.DataFrame:
    """Training lines from ``docs(text)``: at most ``sample`` with a credential of a known form,
    about as many with a random credential instead, and at most ``sample`` others that may hold
    one. Lines are chosen by a hash; those of over 2,000 characters are not used for training."""
    lines = docs.select(F.explode(F.split("text", "\n")).alias("text"))
    lines = lines.where(F.col("text").rlike(TELLING.pattern) & (F.length("text") <= 2000))
    marked = lines.withColumn("secrets", F.regexp_extract_all("text", F.lit(KNOWN_SECRETS), F.lit(0)))
    some = lambda rows: rows.orderBy(F.xxhash64("text"), "text").limit(sample)
    chosen = some(marked.where("size(secrets) > 0")).union(some(marked.where("size(secrets) = 0"))).toPandas()
    return pd.concat([chosen, vary_credentials(chosen, sample)], ignore_index=True)


def find_personal_data(docs: DataFrame, examples: pd.DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``docs(doc_id, text)``.

    Spans are (kind, start, end) in code points with the end exclusive, ordered by kind (email,
    ip, card, phone, secret) and start. The first four come from exact patterns; ``secret`` marks
    credentials found by a conditional random field trained on ``examples``. Null and empty texts
    have no spans. Repeated rows are each returned.
    """
    model = learn(examples)
    # Plain arrays, which workers can read without this package.
    weights = docs.sparkSession.sparkContext.broadcast((model.emit, model.step))

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        found = all_spans(crf.Model(*weights.value), [t or "" for t in texts])
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in row] for row in found], dtype=object)

    return docs.select("doc_id", spans("text").alias("spans"))


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind; overlapping spans become one mark."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def mask_personal_data(docs: DataFrame, examples: pd.DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by marks; null texts stay null."""
    model = learn(examples)
    # Plain arrays, which workers can read without this package.
    weights = docs.sparkSession.sparkContext.broadcast((model.emit, model.step))

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        found = all_spans(crf.Model(*weights.value), [t or "" for t in texts])
        return pd.Series([None if t is None else mask(t, s) for t, s in zip(texts, found)], dtype=object)

    return docs.withColumn("text", masked("text"))
