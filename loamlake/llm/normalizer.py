"""SentencePiece normalisation that tracks the source offset of every output byte."""

import re

import numpy as np

from loamlake.llm.piece_model import PieceModel

SPACE_MARK = "▁".encode()
_SPACE = ord(" ")

# Maps the offset where a rule matches to (number of bytes consumed, replacement bytes).
Matches = dict[int, tuple[int, bytes]]


class CharacterMap:
    """A compiled character map: a double-array trie of source strings followed by their null-terminated replacements."""

    def __init__(self, compiled: bytes) -> None:
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + trie_bytes], "<u4").astype(np.int64)
        # Unpack the bit fields of each trie unit.
        self._labels = units & 0x800000FF
        self._has_leaf = (units >> 8 & 1).astype(bool)
        self._jumps = (units >> 10) << ((units & 0x200) >> 6)
        self._values = units & 0x7FFFFFFF
        self._replacements = compiled[4 + trie_bytes :]

    def longest_matches(self, source: np.ndarray) -> Matches:
        """Return the longest matching rule at each character, traversing the trie from all characters at once."""
        matches: Matches = {}
        if not len(self._jumps):
            return matches
        starts = np.flatnonzero(source & 0xC0 != 0x80)
        nodes = np.full(len(starts), self._jumps[0])
        length = 0
        while len(starts):
            next_bytes = source.take(starts + length, mode="clip")
            units = nodes ^ next_bytes
            is_active = (self._labels[units] == next_bytes) & (
                starts + length < len(source)
            )
            starts = starts[is_active]
            units = units[is_active]
            length = length + 1
            nodes = units ^ self._jumps[units]
            has_leaf = self._has_leaf[units]
            for start, value in zip(
                starts[has_leaf].tolist(),
                self._values[nodes[has_leaf]].tolist(),
                strict=True,
            ):
                matches[start] = (
                    length,
                    self._replacements[value : self._replacements.index(0, value)],
                )
        return matches


class Normalizer:
    """Applies a model's normalisation rules using longest-prefix matching."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._map = CharacterMap(model.character_map)
        self._space = SPACE_MARK if model.escapes_spaces else b" "
        symbol_pattern = b"|".join(
            map(re.escape, sorted(model.user_symbols, key=len, reverse=True))
        )
        self._user_symbol = (
            re.compile(b"(?=(%s))" % symbol_pattern) if symbol_pattern else None
        )

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and the source offset of each output byte, plus a final end offset."""
        matches = self._map.longest_matches(np.frombuffer(text, np.uint8))
        if self._user_symbol:
            matches |= {
                match.start(): (len(match[1]), match[1])
                for match in self._user_symbol.finditer(text)
            }
        start = _skip_leading_spaces(text, matches) if self._model.trims_spaces else 0
        if start == len(text):
            return b"", np.zeros(1, np.int32)

        output, offsets = _apply_rules(text, matches, start)
        if self._model.trims_spaces:
            output, offsets = _collapse_spaces(output, offsets)
        widths = np.ones(len(offsets), np.intp)
        widths[np.flatnonzero(np.frombuffer(output, np.uint8) == _SPACE)] = len(
            self._space
        )
        output = output.replace(b" ", self._space)
        offsets = offsets.repeat(widths)

        dummy = self._space if self._model.adds_dummy_space else b""
        if not self._model.space_is_suffix:
            output = dummy + output
            offsets = np.concatenate([np.full(len(dummy), start, np.int32), offsets])
        end = len(output)
        while self._model.trims_spaces and output.endswith(self._space, 0, end):
            end -= len(self._space)
        if self._model.space_is_suffix:
            return output[:end] + dummy, np.pad(
                offsets[: end + 1], (0, len(dummy)), mode="edge"
            )
        return output[:end], offsets[: end + 1]


def _skip_leading_spaces(text: bytes, matches: Matches) -> int:
    start = 0
    while (rule := matches.get(start, (1, text[start : start + 1])))[1] == b" ":
        start += rule[0]
    return start


def _apply_rules(
    text: bytes, matches: Matches, cursor: int
) -> tuple[bytes, np.ndarray]:
    """Apply the rules from left to right. Every byte of a replacement or character maps to its source start offset."""
    char_offsets = np.arange(len(text) + 1, dtype=np.int32)
    if not text.isascii():
        char_offsets[:-1][np.frombuffer(text, np.uint8) & 0xC0 == 0x80] = 0
        char_offsets = np.maximum.accumulate(char_offsets)
    parts, offsets = [], []
    for start, (length, replacement) in sorted(matches.items()):
        if start >= cursor:
            parts += text[cursor:start], replacement
            offsets += char_offsets[cursor:start], np.full(
                len(replacement), start, np.int32
            )
            cursor = start + length
    return b"".join([*parts, text[cursor:]]), np.concatenate(
        [*offsets, char_offsets[cursor:]]
    )


def _collapse_spaces(text: bytes, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
    data = np.frombuffer(b" " + text, np.uint8)
    keep_mask = (data[1:] != _SPACE) | (data[:-1] != _SPACE)
    return data[1:][keep_mask].tobytes(), offsets[np.append(keep_mask, True)]
