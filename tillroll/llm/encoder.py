"""Tokenize texts within a task, caching token ids per word when that does not affect the output."""

import re
import string
from array import array
from collections.abc import Iterable
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from tillroll.llm.text import dense_ids, lengths_to_offsets

# Latin letters after an optional space are always a single pre-token, so can skip pre-tokenization.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
# UTF-8 lead bytes of all characters that may count as whitespace.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"

# Maximum number of pieces cached across calls (about 60 MB).
_MAX_CACHED_PIECES = 1_500_000


class Encoder:
    """Produces the same ids as tokenizing each text in full, with ``end_id`` appended to each.

    A byte-level BPE tokenizer never merges across word boundaries, so texts are split into pieces
    at those boundaries and only uncached pieces are encoded. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._known = pa.array([], pa.large_string())
        self._known_ids = _pack_ids([])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        texts = texts.fill_null("")
        if _merges_within_words(self._tokenizer):
            pieces, piece_offsets = self._cut(texts)
            dict_encoded = pieces.dictionary_encode()
            packed = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        else:
            packed = self._encode_whole(texts)
            piece_offsets = np.arange(len(texts) + 1)
        _, byte_offsets, data = packed.buffers()
        token_offsets = np.frombuffer(byte_offsets, np.int64)[piece_offsets] // 4
        ids = np.frombuffer(data, np.int32, token_offsets[-1])
        return (
            np.insert(ids, token_offsets[1:], self._end_id),
            np.diff(token_offsets) + 1,
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into pieces. Also return each text's first piece index and the end offset."""
        offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        data = b"".join(texts.cast(pa.large_binary()).to_pylist())

        def byte_mask(values: bytes) -> np.ndarray:
            return np.frombuffer(
                data.translate(bytes(n in values for n in range(256))), bool
            )

        is_start = np.zeros(len(data) + 1, bool)
        # A space or newline directly before a word starts a piece. A newline also ends that piece.
        before_word = ~byte_mask(_WHITESPACE_LEAD_BYTES)[1:]
        before_word[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
        is_start[:-2] = byte_mask(b" \n")[:-1] & before_word
        is_start[1:-1] |= byte_mask(b"\n")[:-1] & before_word
        after_letter = byte_mask(string.ascii_letters.encode())[:-1]
        is_start[1:-1] |= after_letter & byte_mask(string.punctuation.encode())[1:]
        # Keep an added token intact and attached to the preceding whitespace: unlike a word, it
        # does not take the last character of that whitespace run.
        for token in self._tokenizer.get_added_tokens_decoder().values():
            for match in re.finditer(re.escape(token.content.encode()), data):
                is_start[max(match.start() - 1, 0) : match.end()] = False
        is_start[offsets] = True

        splits = np.flatnonzero(is_start)
        buffers = pa.py_buffer(splits), pa.py_buffer(data)
        return pa.LargeStringArray.from_buffers(
            len(splits) - 1, *buffers
        ), splits.searchsorted(offsets)

    def _recall(self, distinct_pieces: pa.Array) -> pa.Array:
        """Return packed ids via the cache, which retains the earliest (mostly common) pieces."""
        indices = dense_ids(pa.concat_arrays([self._known, distinct_pieces]))[
            len(self._known) :
        ]
        uncached = distinct_pieces.filter(indices >= len(self._known))
        ids = pa.concat_arrays([self._known_ids, self._encode_pieces(uncached)])
        self._known = pa.concat_arrays([self._known, uncached])[:_MAX_CACHED_PIECES]
        self._known_ids = ids[:_MAX_CACHED_PIECES]
        return ids.take(indices)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(pieces, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        tokenized = map(
            self._tokenizer.model.tokenize,
            _to_byte_level_alphabet(pieces.filter(is_plain)),
        )
        get_id = attrgetter("id")
        plain_ids = _pack_ids(map(get_id, tokens) for tokens in tokenized)
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(
            [plain_ids, self._encode_whole(pieces.filter(~is_plain))]
        ).take(indices)

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        return _pack_ids(
            encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
        )


def _merges_within_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and isinstance(tokenizer.model, models.BPE)
        and not tokenizer.model.dropout
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
    )


def _to_byte_level_alphabet(words: pa.Array) -> list[str]:
    """Map printable bytes to themselves and others to code points from U+0100, as the model does."""
    code_points = sorted(map(ord, pre_tokenizers.ByteLevel.alphabet()))
    replacements = (code_point for code_point in code_points if code_point > 0xFF)
    alphabet = np.array(
        [n if n in code_points else next(replacements) for n in range(256)], "<u2"
    )
    delimited = b"\n".join(
        [*words.cast(pa.large_binary()).to_numpy(zero_copy_only=False), b""]
    )
    mapped = alphabet[np.frombuffer(delimited, np.uint8)].tobytes().decode("utf-16-le")
    return mapped.split(chr(alphabet[ord("\n")]))[:-1]


def _pack_ids(rows: Iterable[Iterable[int]]) -> pa.Array:
    """Pack each row of ids into a binary value of int32s, the fastest layout for Arrow ``take``."""
    ids, offsets = array("i"), array("q", [0])
    for row in rows:
        ids.extend(row)
        offsets.append(len(ids))
    buffers = [None, pa.py_buffer(4 * np.asarray(offsets)), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
