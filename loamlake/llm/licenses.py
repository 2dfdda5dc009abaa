"""Detect licence statements by conditional compression and verify them with a word-level diff.

Text spans that share bigrams with any template are candidate blocks. Each block is compressed with each template as a
raw zstandard dictionary. A template only saves bytes where it overlaps the block, so templates are ranked by bytes
saved. Compression cannot distinguish "version 2" from "version 3", so the top candidates are then diffed word by word.
All processing runs in the scan tasks, without a shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from loamlake.llm.documents import text_or_empty
from loamlake.llm.license_templates import Template, standard_templates

EXACT = "exact"
VARIANT = "variant"
ALTERED = "altered"

# Words whose presence or absence changes what a licence permits. Numbers are treated the same way.
_DECISIVE_WORDS = frozenset(
    "affero commercial except later lesser nc nd neither never no noderivatives non noncommercial nor not only "
    "prohibited sa sharealike unless without".split()
)
_NEGATIONS = frozenset("longer neither never nor not".split())
# Words that a notice may add or omit and still name the same licence.
_STOP_WORDS = frozenset(
    "a an and conditions international license of terms the v version".split()
)
_WORD_NORMALIZATIONS = {
    "licence": "license",
    "licenced": "licensed",
    "isn't": "not",
    "aren't": "not",
    "wasn't": "not",
}

# The first alternative skips numbered list markers.
_WORD = re.compile(r"(?m:^[ \t*#/]*\d\.(?= ))|(\d+(?:\.\d+)*|[^\W\d_]+(?:['’][tT]\b)?)")
_MAX_GAP_WORDS = 8
_MIN_SAVINGS_RATIO = 0.5
_MIN_COVERAGE = 0.75
_WORDS_PER_ALLOWED_EDIT = 12
_BLOCK_CACHE_SIZE = 4096
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "wording": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "saved_bytes": pa.int64(),
            "missing_words": pa.list_(pa.string()),
            "added_words": pa.list_(pa.string()),
        }
    )
)


def scan_licenses(
    documents: DataFrame, templates: Sequence[Template] | None = None
) -> DataFrame:
    """Return one row per document: `doc_id`, confirmed `licenses` in alphabetical order, and all `findings`.

    A finding has the `license`, its `start` and `end` in code points, the `saved_bytes`, and the `missing_words` and
    `added_words` relative to the template. Its `wording` is `exact`, `variant` for insignificant differences, or
    `altered` if a name, number, restriction or negation differs. Altered findings do not confirm a licence. Case,
    punctuation and line breaks are ignored, and ties are broken by template order.

    Texts are scanned in full, and null or empty text has no findings. Duplicate rows are preserved, other columns
    are ignored, and empty input returns no rows. Each template must contain at least two words.
    """
    templates = standard_templates() if templates is None else list(templates)

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = LicenseScanner(templates)
        for texts in batches:
            candidate_mask = pc.match_substring_regex(
                texts, scanner.cue, ignore_case=True
            ).to_pylist()
            pairs = zip(texts, candidate_mask, strict=True)
            yield pa.array(
                [
                    scanner.scan(text.as_py()) if is_candidate else []
                    for text, is_candidate in pairs
                ],
                _FINDINGS_TYPE,
            )

    scanned = documents.select(
        "doc_id", scan_batches(F.make_valid_utf8(text_or_empty())).alias("findings")
    )
    confirmed = F.filter("findings", lambda finding: finding["wording"] != ALTERED)[
        "license"
    ]
    return scanned.select(
        "doc_id",
        F.array_sort(F.array_distinct(confirmed)).alias("licenses"),
        "findings",
    )


class Finding(NamedTuple):
    """A text span that matches a licence template."""

    license: str
    wording: str
    start: int
    end: int
    saved_bytes: int
    missing_words: list[str]
    added_words: list[str]


class LicenseScanner:
    """Matches text against licence templates, using one compressor per template."""

    def __init__(self, templates: Sequence[Template]) -> None:
        self._licenses = [template.license for template in templates]
        self._wordings = [
            _tokenize_with_spans(template.wording)[0] for template in templates
        ]
        self._pairs = {bigram for words in self._wordings for bigram in pairwise(words)}
        self._plain = _build_compressor([])
        self._primed = [_build_compressor(words) for words in self._wordings]
        # Prefilter: a text can only match a template if it contains one of that template's longest words.
        self._cues = {
            word for words in self._wordings for word in _select_prefilter_words(words)
        }
        spellings = {
            spelling
            for spelling, word in _WORD_NORMALIZATIONS.items()
            if word in self._cues
        }
        self.cue = "|".join(map(re.escape, sorted(self._cues | spellings)))
        self._reach = max(
            (len(words) + 2 * _boundary_tolerance(words) for words in self._wordings),
            default=0,
        )
        self._best_match = lru_cache(maxsize=_BLOCK_CACHE_SIZE)(self._closest_template)

    def scan(self, text: str) -> list[Finding]:
        """Return the findings in a text, in order of appearance."""
        words, spans = _tokenize_with_spans(text)
        findings = []
        for match in (
            match
            for block in self._candidate_blocks(words)
            for match in self._in_windows(words, *block)
        ):
            start = spans[match.start][0]
            end = spans[match.end - 1][1]
            preceding_text = re.split(
                r"[.!?;:\n]", text[spans[max(match.start - 2, 0)][0] : start]
            )[-1]
            match_type = (
                ALTERED
                if _NEGATIONS.intersection(_tokenize_with_spans(preceding_text)[0])
                else match.wording
            )
            findings.append(match._replace(wording=match_type, start=start, end=end))
        return findings

    def ranking(self, block: Sequence[str]) -> list[tuple[int, int]]:
        """Return (bytes saved, template index) pairs for a block of words, sorted by descending savings."""
        data = " ".join(block).encode()
        baseline_size = len(self._plain.compress(data))
        savings = [
            (baseline_size - len(compressor.compress(data)), index)
            for index, compressor in enumerate(self._primed)
        ]
        return sorted(savings, key=lambda saving: -saving[0])

    def _candidate_blocks(self, words: list[str]) -> list[tuple[int, int]]:
        blocks = []
        for index, bigram in enumerate(pairwise(words)):
            if bigram in self._pairs:
                start = (
                    blocks.pop()[0]
                    if blocks and index <= blocks[-1][1]
                    else max(index - 2, 0)
                )
                blocks.append((start, min(index + 2 + _MAX_GAP_WORDS, len(words))))
        return blocks

    def _in_windows(self, words: list[str], start: int, end: int) -> Iterator[Finding]:
        """Scan a block of any length in sliding windows whose overlap covers the longest possible finding."""
        while start < end:
            next_start = end if end - start <= 2 * self._reach else start + self._reach
            for match in self._matches(words, start, min(start + 2 * self._reach, end)):
                if match.start < next_start:
                    next_start = max(next_start, match.end)
                    yield match
            start = next_start

    def _matches(self, words: list[str], start: int, end: int) -> list[Finding]:
        """Find the best match in a word range, recurse on both sides of it, and return all matches in order."""
        block = tuple(words[start:end])
        if self._cues.isdisjoint(block) or not (match := self._best_match(block)):
            return []
        match = match._replace(start=start + match.start, end=start + match.end)
        return [
            *self._matches(words, start, match.start),
            match,
            *self._matches(words, match.end, end),
        ]

    def _closest_template(self, block: Sequence[str]) -> Finding | None:
        """Return the best match, stopping once savings fall well below those of the first confirmed template."""
        block_words = set(block)
        matches = []
        min_saved_bytes = 1
        for saved_bytes, index in self.ranking(block):
            if saved_bytes < min_saved_bytes:
                break
            template_words = self._wordings[index]
            if _has_min_coverage(
                template_words,
                [word for word in template_words if word not in block_words],
            ):
                match = _diff_against_template(
                    self._licenses[index], template_words, block, saved_bytes
                )
                matches += [match] if match else []
                if match and match.wording != ALTERED:
                    min_saved_bytes = max(
                        min_saved_bytes, _MIN_SAVINGS_RATIO * saved_bytes
                    )
        return max(matches, key=_match_rank, default=None)


def _diff_against_template(
    license_id: str, template_words: list[str], block: Sequence[str], saved_bytes: int
) -> Finding | None:
    """Diff a template against the block around their longest common run, returning None if they differ too much."""
    anchor = SequenceMatcher(
        None, template_words, block, autojunk=False
    ).find_longest_match()
    tolerance = _boundary_tolerance(template_words)
    start = max(anchor.b - anchor.a - tolerance, 0)
    window = block[start : anchor.b - anchor.a + len(template_words) + tolerance]
    runs = SequenceMatcher(
        None, template_words, window, autojunk=False
    ).get_matching_blocks()[:-1]
    matched_indices = {
        index for run in runs for index in range(run.a, run.a + run.size)
    }
    missing = [
        word
        for index, word in enumerate(template_words)
        if index not in matched_indices
    ]
    if not runs or not _has_min_coverage(template_words, missing):
        return None
    added = [
        word
        for run, next_run in pairwise(runs)
        for word in window[run.b + run.size : next_run.b]
    ]
    changes = [word for word in missing + added if word not in _STOP_WORDS]
    if 2 * len(changes) > len(template_words):
        return None
    has_decisive_change = any(
        word in _DECISIVE_WORDS or word[0].isdigit() for word in changes
    )
    if (
        has_decisive_change
        or len(changes) > len(template_words) // _WORDS_PER_ALLOWED_EDIT
    ):
        match_type = ALTERED
    else:
        match_type = VARIANT if missing or added else EXACT
    return Finding(
        license_id,
        match_type,
        start + runs[0].b,
        start + runs[-1].b + runs[-1].size,
        saved_bytes,
        missing,
        added,
    )


def _boundary_tolerance(template_words: list[str]) -> int:
    """Return how many extra words to search at each end of a template to allow for insertions."""
    return _MAX_GAP_WORDS + len(template_words) // 4


def _match_rank(match: Finding) -> tuple[bool, int]:
    num_matched = match.end - match.start - len(match.added_words)
    return match.wording != ALTERED, num_matched - len(match.missing_words) - len(
        match.added_words
    )


def _has_min_coverage(template_words: list[str], missing: list[str]) -> bool:
    return sum(word not in _STOP_WORDS for word in missing) <= _max_missing_words(
        template_words
    )


def _max_missing_words(template_words: list[str]) -> int:
    """Return how many template words, excluding stop words, a block may omit and still match."""
    return int(
        (1 - _MIN_COVERAGE) * sum(word not in _STOP_WORDS for word in template_words)
        + 1e-9
    )


def _select_prefilter_words(template_words: list[str]) -> list[str]:
    """Select enough of a template's longest words that any matching block must contain at least one."""
    return sorted(
        (word for word in template_words if word not in _STOP_WORDS),
        key=len,
        reverse=True,
    )[: _max_missing_words(template_words) + 1]


def _tokenize_with_spans(text: str) -> tuple[list[str], list[tuple[int, int]]]:
    """Return the normalized words and numbers in a text, along with their character spans."""
    matches = [match for match in _WORD.finditer(text) if match[1]]
    words = (match[1].lower().replace("’", "'").removesuffix(".0") for match in matches)
    return [_WORD_NORMALIZATIONS.get(word, word) for word in words], [
        match.span() for match in matches
    ]


def _build_compressor(words: list[str]) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        f" {' '.join(words)} ".encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        level=6, dict_data=dictionary if words else None, write_content_size=False
    )
