"""Detect credentials in text using regex rules and a characters-per-token heuristic.

A BPE vocabulary averages three to five characters per token on words and identifiers, but under
two on random strings. Long strings with such a low ratio are flagged unless they look like a
digest or a public identifier, which are equally random but grant no access.
Texts are scanned within their partitions, with no shuffle.
"""

import base64
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from gaugebook.llm.shuffles import broadcast_model
from gaugebook.llm.spans import redact, span_report
from gaugebook.llm.tables import limit_arrow_batch_size, read_documents, sanitize_text
from gaugebook.llm.tokenization import vocabulary_path

VOCABULARY = "byte_bpe_50k.tiktoken"
MIN_RANDOM_LENGTH = 20
MAX_CHARACTERS_PER_TOKEN = 1.9


class Rule(NamedTuple):
    """A regex rule. A match counts only if its last group has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int


class Span(NamedTuple):
    """The location of a secret as code point offsets, with ``end`` exclusive."""

    kind: str
    start: int
    end: int


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    Rule("access", "(AKIA[A-Z0-9]{12,})", 16),
    Rule("hex", "([0-9a-f]{32,})", 32),
)

# Pre-tokenization pattern, applied before the BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Digests and public identifiers, which are stripped from a candidate before it is scored.
_ALLOWLIST_PATTERN = re.compile(
    r"""(?<![A-Za-z0-9])(?:
        [0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}      # UUID
      | (?:0x)?(?:[0-9A-Fa-f]{8}){3,16}                           # object id, MD5 to SHA-512
      | (?:md5|sha1|sha256|sha384|sha512)-[A-Za-z0-9+/]+=*        # subresource integrity
      | [0-7][0-9A-HJKMNP-TV-Z]{25}                               # ULID
      | Qm[1-9A-HJ-NP-Za-km-z]{44} | bafy[a-z2-7]{55}             # content address
      | [A-Z]{2}[0-9]{2}[A-Z]{0,4}[0-9]{10,}[A-Z]?[0-9]*          # IBAN
      | [0-9]{4}-?[0-9]{2}-?[0-9]{2}(?:T[0-9-]{2,8}Z?)?           # date and time
    )(?![A-Za-z0-9])""",
    re.VERBOSE,
)
# Prefixes that indicate encoded content or a labelled digest.
_ALLOWLIST_PREFIX_PATTERN = re.compile(
    r"""(?:;base64,|\b(?:md5|sha-?[0-9]+|h1|checksum|digest|etag)["']? ?[:= ] ?["']?)\Z""",
    re.IGNORECASE,
)
# Words in any language, even with a number attached, switch character class at most once.
_CLASS_SWITCH = re.compile("[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])")
_MIN_CLASS_SWITCHES = 3
_PREFIX_CHARACTERS = 16
# Long strings are tokenized in segments because BPE merging is quadratic in the length.
_SEGMENT_LENGTH = 256

_SPANS_TYPE = "array<struct<kind:string, start:int, end:int>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


class SecretScanner:
    """Finds spans matching :data:`BASE_RULES`, plus ``random`` spans those rules do not cover.

    ``ranks_path`` is a vocabulary in tiktoken format. A string counts as random if it has at least
    ``min_length`` characters, mixes digits or cases, and scores at most ``max_characters_per_token``.
    """

    def __init__(
        self,
        ranks_path: str | Path,
        min_length: int = MIN_RANDOM_LENGTH,
        max_characters_per_token: float = MAX_CHARACTERS_PER_TOKEN,
    ):
        self._ranks = Path(ranks_path).read_bytes()
        self._min_length = min_length
        self._max_characters_per_token = max_characters_per_token

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        """Return the spans in each text, sorted by start offset and then by rule order."""
        spans_by_row = [[] for _ in range(len(texts))]
        for rule in BASE_RULES:
            for row, matches in _find_matches(texts, rule.pattern):
                valid_matches = (
                    m for m in matches if len(m[m.lastindex]) >= rule.min_length
                )
                spans_by_row[row] += [
                    Span(rule.kind, *match.span()) for match in valid_matches
                ]
        for row, matches in _find_matches(
            texts, f"[A-Za-z0-9+/_-]{{{self._min_length},}}={{0,2}}"
        ):
            random_spans = [
                Span("random", *m.span()) for m in matches if self._looks_random(m)
            ]
            spans_by_row[row] += _filter_uncovered_spans(
                random_spans, spans_by_row[row]
            )
        return [sorted(spans, key=lambda span: span.start) for spans in spans_by_row]

    def characters_per_token(self, text: str) -> float:
        """Return the mean number of characters per token for a non-empty string."""
        segments = (
            text[i : i + _SEGMENT_LENGTH] for i in range(0, len(text), _SEGMENT_LENGTH)
        )
        return len(text) / sum(len(self._encoding.encode_ordinary(s)) for s in segments)

    def _looks_random(self, match: re.Match) -> bool:
        candidate = _ALLOWLIST_PATTERN.sub("", match[0])
        start = match.start()
        return (
            len(candidate) >= self._min_length
            and len(_CLASS_SWITCH.findall(candidate)) >= _MIN_CLASS_SWITCHES
            and not _ALLOWLIST_PREFIX_PATTERN.search(
                match.string, max(0, start - _PREFIX_CHARACTERS), start
            )
            and self.characters_per_token(candidate) <= self._max_characters_per_token
        )

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        lines = map(bytes.split, self._ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            "secret_scan",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )


def default_scanner(tokenizer_dir: str | None = None) -> SecretScanner:
    """Create a scanner with the byte-level vocabulary that the default threshold was tuned for."""
    return SecretScanner(vocabulary_path(VOCABULARY, tokenizer_dir))


def find_secrets(documents: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Return ``doc_id, spans`` for every row, including rows with null or duplicate ids.

    A null or empty text has no spans. The span of an assignment includes the key name.
    """
    return documents.select("doc_id", _secret_spans(documents, scanner).alias("spans"))


def redact_secrets(documents: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Replace secrets in ``text`` with markers such as ``[HEX]``, keeping all rows and columns.

    Null texts and texts without secrets are unchanged.
    """
    return documents.withColumn(
        "text", redact(col("text"), _secret_spans(documents, scanner))
    )


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets in every document."""
    spans_df = find_secrets(read_documents(spark, data_dir), default_scanner())
    return span_report(spans_df, [rule.kind for rule in BASE_RULES])


def _secret_spans(documents: DataFrame, scanner: SecretScanner) -> Column:
    limit_arrow_batch_size(documents.sparkSession)
    broadcast_scanner = broadcast_model(documents.sparkSession, scanner)

    @arrow_udf(_SPANS_TYPE)
    def secret_spans(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_scanner.value.scan(texts), _ARROW_SPANS_TYPE)

    return secret_spans(sanitize_text(col("text")))


def _find_matches(
    texts: pa.Array, pattern: str
) -> Iterator[tuple[int, Iterator[re.Match]]]:
    """Yield each matching row's index and matches, prefiltering with Arrow's much faster regex."""
    compiled = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield row, compiled.finditer(texts[row].as_py())


def _filter_uncovered_spans(
    spans: list[Span], existing_spans: list[Span]
) -> list[Span]:
    """Return the ``spans`` that are not fully covered by ``existing_spans``."""
    covered = bytearray(max((span.end for span in spans + existing_spans), default=0))
    for _, start, end in existing_spans:
        covered[start:end] = b"\1" * (end - start)
    return [span for span in spans if 0 in covered[span.start : span.end]]
