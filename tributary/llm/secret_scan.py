"""Secrets in texts, and credentials whose parts are only telling together.

Some patterns are secrets by themselves: assignments to a password-like name, cloud access ids,
long hexadecimal strings.  Others are weak: an account name, a random-looking string, a service
address.  Weak parts are reported only when their complement stands in the same scope: a secret
beside an identifier or an endpoint, or inside an endpoint's address.  Scopes are found with an interval
join: the text is laid out in cells as wide as the scope, each part is entered in every cell that it
covers, weak ones also in those that their scope reaches, and the exact distance decides.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.texts import saved, text_or_empty, with_text_columns

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ACCOUNT = re.compile(r"""\b(?:user(?:name)?|login|client_?id|account(?:_?id)?|access_?key(?:_?id)?)["']?\x20*[:=]\x20*["']?[A-Za-z0-9._@+-]{3,}""",
                     re.ASCII | re.IGNORECASE)
RANDOM = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
#: The same in an address, where slashes are between the parts of a path.
RANDOM_IN_ADDRESS = re.compile(r"[A-Za-z0-9+_-]{20,}={0,2}")
ADDRESS = re.compile(r"""(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+""", re.ASCII)
#: Kinds in the order in which spans with one start are listed.
KINDS = ["assign", "access", "hex", "account", "random", "address"]
#: What a kind contributes to a credential.
ROLES = {"assign": "secret", "hex": "secret", "random": "secret", "access": "identifier", "account": "identifier", "address": "endpoint"}
WEAK = ("account", "random", "address")
#: Characters between parts of one credential, at most.
SCOPE = 200
SPAN = "struct<start: bigint, kind: int, `end`: bigint>"


def looks_random(value: str) -> bool:
    """Whether a string mixes digits, small and capital letters."""
    return any(map(str.isdigit, value)) and any(map(str.islower, value)) and any(map(str.isupper, value))


def random_parts(text: str, addresses: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Start and end of every random-looking string; ``addresses`` has the spans of addresses, by start."""
    for whole in RANDOM.finditer(text):
        if looks_random(whole[0]):
            at = bisect(addresses, (whole.start(), len(text)))
            inside = at > 0 and addresses[at - 1][1] > whole.start()
            for m in RANDOM_IN_ADDRESS.finditer(text, *whole.span()) if inside else (whole,):
                if looks_random(m[0]):
                    yield m.span()


def find_parts(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of every strong and weak part of a text, by start and kind."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found += [(m.start(), 3, m.end()) for m in ACCOUNT.finditer(text)]
    addresses = [m.span() for m in ADDRESS.finditer(text)]
    found += [(start, 4, end) for start, end in random_parts(text, addresses)]
    found += [(start, 5, end) for start, end in addresses]
    return sorted(found)


def spelled(parts: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in parts)


def scan_secrets(docs: DataFrame, scope: int = SCOPE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All secrets of every document: one row per row of ``docs``, with its id and a text key.

    Columns: doc_id, text_key, n_assign, n_access, n_hex, base_sha256 (of the strong spans as
    ``kind:start:end``), and spans, an array of start, kind and end in characters.  Weak parts are
    in spans only where they complete a credential.  Repeated rows get equal results; null and
    empty texts have no spans.
    """
    strong = len(KINDS) - len(WEAK)

    def work(texts: list[str]) -> list:
        parts = [find_parts(t) for t in texts]
        base = [[p for p in found if p[1] < strong] for found in parts]
        return [*([sum(p[1] == k for p in found) for found in base] for k in range(strong)),
                [hashlib.sha256(spelled(found).encode()).hexdigest() for found in base],
                [[{"start": a, "kind": k, "end": b} for a, k, b in found] for found in parts]]

    keyed = docs.select(F.col(doc_id).alias("doc_id"), text_or_empty(text).alias("text")).withColumn("text_key", F.xxhash64("text"))
    added = f"n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, parts array<{SPAN}>"
    scanned = saved(with_text_columns(keyed, "text", added, work, keep=["doc_id", "text_key"]), "secret-parts")
    linked = (link_parts(scanned.where(F.exists("parts", lambda p: p["kind"] >= strong)), scope)
              .withColumnsRenamed({"doc_id": "linked_id", "text_key": "linked_key"}))
    joined = scanned.join(linked, (F.col("text_key") == F.col("linked_key")) & F.col("doc_id").eqNullSafe(F.col("linked_id")), "left")
    sure = F.filter("parts", lambda p: p["kind"] < strong)
    return joined.select("doc_id", "text_key", "n_assign", "n_access", "n_hex", "base_sha256",
                         F.array_sort(F.concat(sure, F.coalesce("linked", F.array().cast(f"array<{SPAN}>")))).alias("spans"))


def link_parts(scanned: DataFrame, scope: int) -> DataFrame:
    """The weak parts that complete a credential, collected by document: (doc_id, text_key, linked)."""
    roles = F.array(*[F.lit(ROLES[k]) for k in KINDS])
    parts = (scanned.select("doc_id", "text_key", "parts").dropDuplicates(["doc_id", "text_key"]).select("doc_id", "text_key", F.inline("parts"))
             .withColumn("role", roles[F.col("kind")]))

    def cells(reach: int):
        """Every cell that a part covers with ``reach`` characters on either side."""
        return F.explode(F.sequence(F.floor((F.col("start") - reach) / scope), F.floor((F.col("end") + reach) / scope))).alias("cell")

    a = parts.where(F.col("kind").isin([KINDS.index(k) for k in WEAK])).select("*", cells(scope)).alias("a")
    b = parts.withColumnRenamed("doc_id", "other_id").select("*", cells(0)).alias("b")
    complement = ((F.col("a.text_key") == F.col("b.text_key")) & F.col("a.doc_id").eqNullSafe(F.col("b.other_id")) & (F.col("a.cell") == F.col("b.cell"))
                  & ((F.col("a.role") == "secret") != (F.col("b.role") == "secret")))
    between = F.greatest(F.col("b.start") - F.col("a.end"), F.col("a.start") - F.col("b.end"))
    # An account may look random itself; only an address holds other parts.
    held = (F.col("a.role") == "endpoint") | (F.col("b.role") == "endpoint")
    found = a.join(b, complement & (between <= scope) & ((between >= 0) | held), "left_semi")
    return found.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "kind", "end")).alias("linked"))


def spelled_spans(spans: str = "spans"):
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])))


def redact_secrets(docs: DataFrame, mask: str = "[secret]", scope: int = SCOPE, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with every reported span replaced by a mask; other rows and columns stay as they are."""
    found = (scan_secrets(docs, scope, doc_id, text).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_key"])
             .select(F.col("doc_id").alias("found_id"), "text_key", "spans"))
    keyed = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("row_id"), F.col(text).alias("row_text"))
    keyed = keyed.withColumn("row_key", F.xxhash64(text_or_empty("row_text")))
    joined = keyed.join(found, (F.col("row_key") == F.col("text_key")) & F.col("row_id").eqNullSafe(F.col("found_id")), "left")

    def work(texts: list[str], spans: list) -> list:
        return [[masked(t, s or [], mask) for t, s in zip(texts, spans, strict=True)]]

    done = with_text_columns(joined, "row_text", "clean_text string", work, keep=["row", "row_text"], also="spans")
    clean = F.when(F.col("row_text").isNotNull(), F.col("clean_text")).alias(text)
    return done.select(*[clean if c == text else F.col(f"row.`{c}`") for c in docs.columns])


def masked(text: str, spans: list[dict], mask: str) -> str:
    """The text with each stretch of overlapping spans replaced by one mask."""
    parts, at = [], 0
    for span in sorted(spans, key=lambda s: s["start"]):
        if span["start"] >= at:
            parts += [text[at:span["start"]], mask]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]])
