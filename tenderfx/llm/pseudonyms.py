"""Keyed, format-preserving pseudonymization of PII.

A pseudonym depends only on the value and the secret. Equal values therefore get the same pseudonym
across documents, tasks and runs without a lookup table or a shuffle, distinct values never
collide, and anyone with the secret can restore the originals.
"""

import re
from collections.abc import Iterator, Sequence
from hashlib import blake2b

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tenderfx.llm.feistel import Permutation
from tenderfx.llm.frames import extend, valid_text
from tenderfx.llm.personal_formats import PII_FORMATS
from tenderfx.llm.tasks import map_in_slices, make_struct_array

PII_TYPES = tuple(PII_FORMATS)
# Every supported PII value contains one of these characters and never spans multiple lines.
PII_PREFILTER_PATTERN = "[0-9@]"

_FINDING_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("pseudonym", pa.string())]
)
_RESULT_SCHEMA = (
    "text string, findings array<struct<kind: string, start: int, pseudonym: string>>"
)


def pseudonymize(
    documents: DataFrame, secret: str, kinds: Sequence[str] = PII_TYPES
) -> DataFrame:
    """Replace PII in ``text`` and add ``findings`` with each replacement's kind, start and value.

    ``start`` is a zero-based code point offset into the rewritten text. Values that fail
    validation, such as a wrong check digit or 30 February, are not replaced. Texts without
    findings, including null and empty ones, are returned unchanged. Rows are processed
    independently, so ids and duplicates have no effect.

    Texts are never truncated, and an empty input produces an empty result. Other columns pass
    through unless an output column has the same name.
    """
    return _rewrite_documents(documents, PiiRewriter(secret, kinds))


def restore(
    documents: DataFrame, secret: str, kinds: Sequence[str] = PII_TYPES
) -> DataFrame:
    """Reverse ``pseudonymize``; only a date's zero padding or month abbreviation may be lost."""
    return _rewrite_documents(documents, PiiRewriter(secret, kinds, inverse=True))


class PiiRewriter:
    """Finds valid values of the selected PII types in a text and permutes them."""

    def __init__(
        self, secret: str, kinds: Sequence[str] = PII_TYPES, inverse: bool = False
    ):
        if not secret or not kinds or set(kinds) - set(PII_TYPES):
            raise ValueError(
                f"give a secret and some of these kinds: {', '.join(PII_TYPES)}"
            )
        self._permutation = Permutation(blake2b(secret.encode()).digest(), inverse)
        selected = {kind: spec for kind, spec in PII_FORMATS.items() if kind in kinds}
        self._formats = [
            (kind, re.compile(pattern), f) for kind, (pattern, f) in selected.items()
        ]
        self._any_format = re.compile(
            "|".join(pattern for pattern, _ in selected.values())
        )

    def rewrite(self, text: str) -> tuple[str, list[tuple[str, int, str]]]:
        """Return the rewritten text and a ``(kind, start, new value)`` tuple per replacement."""
        parts = []
        findings = []
        cursor = 0
        length_delta = 0
        line_start = 0
        for line in text.split("\n"):
            for kind, start, stop, value in self._replacements(line):
                parts += text[cursor : line_start + start], value
                findings.append((kind, line_start + start + length_delta, value))
                cursor = line_start + stop
                length_delta = length_delta + len(value) - (stop - start)
            line_start += len(line) + 1
        return "".join(parts) + text[cursor:], findings

    def _replacements(self, line: str) -> Iterator[tuple[str, int, int, str]]:
        position = 0 if re.search(PII_PREFILTER_PATTERN, line) else len(line)
        while match := self._any_format.search(line, position):
            position = match.start() + 1
            if replacement := self._replacement_at(line, match.start()):
                kind, position, value = replacement
                yield kind, match.start(), position, value

    def _replacement_at(self, line: str, start: int) -> tuple[str, int, str] | None:
        for kind, pattern, permute in self._formats:
            search_end = len(line)
            while match := pattern.match(line, start, search_end):
                if value := permute(match[0], self._permutation):
                    return kind, match.end(), value
                # An invalid match may end in an unrelated word or number, so retry without it.
                search_end = line.rfind(" ", start, match.end())
        return None


def _rewrite_documents(documents: DataFrame, rewriter: PiiRewriter) -> DataFrame:
    def rewrite_batch(texts: pa.Array) -> pa.Array:
        """Rewrite a batch, returning null for unchanged texts to avoid sending them to the JVM."""
        new_texts = [None] * len(texts)
        findings = [[]] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, PII_PREFILTER_PATTERN)
        ).to_pylist():
            text, findings[row] = rewriter.rewrite(texts[row].as_py())
            new_texts[row] = text if findings[row] else None
        return make_struct_array(
            text=pa.array(new_texts, pa.string()),
            findings=pa.array(findings, pa.list_(_FINDING_TYPE)),
        )

    return extend(
        documents,
        map_in_slices(
            documents.sparkSession, valid_text("text"), rewrite_batch, _RESULT_SCHEMA
        ),
        lambda result: {
            "text": coalesce(result.text, "row.text"),
            "findings": result.findings,
        },
    )
