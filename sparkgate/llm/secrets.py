"""Secret scan: credentials and random strings in document texts.

Three patterns find assigned passwords and tokens, cloud access keys and long
hexadecimal strings.  A fourth test needs no pattern: a byte-pair vocabulary
spends few characters per token on random strings, because they hold none of the
frequent words and syllables it was built from.  Known digests and identifiers
look random too and are left out of that test.
"""

from __future__ import annotations

import base64
import re
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgate.llm.common import read_table, stored
from sparkgate.llm.tokens import default_tokenizer

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
#: Shortest assigned value, access key and hexadecimal string that count.
LEAST = {"assign": 6, "access": 20, "hex": 24}
#: The pattern kinds, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex")

#: Strings that may be random: long and unbroken, with letters.  So may be their parts,
#: since a key can stand behind a long path of ordinary words.
UNBROKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
PART = re.compile(r"[A-Za-z0-9+]{20,}={0,2}")
LETTER = re.compile("[A-Za-z]")
#: Digests by their usual lengths in hexadecimal, identifiers by their groups, joined
#: words that are each shorter than a key, alphabets, nucleotide sequences and one letter repeated.
KNOWN = re.compile(
    r"[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|[A-Za-z]{1,19}([_-][A-Za-z]{1,19})*[_-]?[0-9]{1,8}"
    r"|[+/_-]*[A-Za-z]{1,19}([+/_-]+[A-Za-z]{1,19})*[+/_-]*=*"
    r"|((?i:abcdefghijklmnopqrstuvwxyz)[0-9+/_-]*)+=*"
    r"|[A-Z]?[a-z]{2,15}([A-Z][a-z]{2,15})+"
    r"|[ACGTUN]+|[acgtun]+|(?P<letter>[A-Za-z])(?P=letter)*"
)
#: Below so many characters per token a string counts as random.
CHARACTERS_PER_TOKEN = 2.2
#: Characters that are encoded at once; the time for one long word grows with its square.
SLICE = 1000
#: How the vocabulary's byte pairs were split into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPANS = "array<struct<kind: string, start: int, end: int>>"


@cache
def _vocabulary(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def looks_random(string: str, vocabulary_path: str, least_ratio: float) -> bool:
    """Whether a string that is nothing known has few characters per token."""
    if not LETTER.search(string) or KNOWN.fullmatch(string):
        return False
    encode = _vocabulary(vocabulary_path).encode_ordinary
    tokens = sum(len(encode(string[i : i + SLICE])) for i in range(0, len(string), SLICE))
    return len(string) < least_ratio * tokens


def secret_spans(text: str | None, vocabulary_path: str, least_ratio: float) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by start and then kind."""
    if not text:
        return []
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST["assign"]]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST["access"]]
    found += [("hex", *m.span()) for m in HEX.finditer(text) if len(m[0]) >= LEAST["hex"]]
    for m in UNBROKEN.finditer(text):
        if looks_random(m[0], vocabulary_path, least_ratio):
            found.append(("random", *m.span()))
            continue
        for part in PART.finditer(text, *m.span()):
            if part.span() != m.span() and looks_random(part[0], vocabulary_path, least_ratio):
                found.append(("random", *part.span()))
    order = (*KINDS, "random")
    return sorted(found, key=lambda s: (s[1], order.index(s[0])))


def find_secrets(
    docs: DataFrame, vocabulary_path: str, characters_per_token: float = CHARACTERS_PER_TOKEN
) -> DataFrame:
    """Add ``secrets``: the spans found in each whole text.

    Null and empty texts have none.  A column of that name is replaced; all other
    columns and all rows, repeated ones included, stay as they are.
    """

    @F.udf(SPANS, useArrow=True)
    def spans(text):
        return secret_spans(text, vocabulary_path, characters_per_token)

    return docs.withColumn("secrets", spans("text"))


def redact_secrets(found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace every span of ``secrets`` in the text by ``mark`` and drop the column.

    Overlapping spans become one mark.
    """

    @F.udf("string", useArrow=True)
    def redact(text, secrets):
        if not secrets:
            return text
        parts, at = [], 0
        for span in secrets:
            if span["start"] >= at:
                parts += [text[at : span["start"]], mark]
            at = max(at, span["end"])
        return "".join([*parts, text[at:]])

    return found.withColumn("text", redact("text", "secrets")).drop("secrets")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets in every document."""
    found = find_secrets(read_table(spark, data_dir, "documents"), default_tokenizer("byte_bpe_50k.tiktoken"))

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(of(*KINDS)), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def redacted_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with every secret in their texts replaced by a mark.

    The spans are stored before the texts are redacted.  In one pass every task would
    hold two Python workers, and all of them stay for the work that follows.
    """
    rows = docs.select(F.struct("*").alias("document"), "text")
    found = find_secrets(rows, default_tokenizer("byte_bpe_50k.tiktoken")).select("document", "secrets")
    clean = redact_secrets(stored(found, "found-secrets").withColumn("text", F.col("document.text")))
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(document.alias("document")).select("document.*")
