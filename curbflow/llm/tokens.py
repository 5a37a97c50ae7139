"""Turning texts into token ids with a tokenizer file of the ``tokenizers`` library."""

import codecs
import os
import struct
from collections.abc import Sequence
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from curbflow.llm.batches import chunk_by_weight

ID_BYTES = 4

_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_PROBE_TEXT = (
    "It's  a\tProbe, naïve ÉTÉ... Straße?!\n\nx1-2 (ΟΔΟΣ) e\u0301 \u0301 a\u00a0b 東京 "
)
_CHARACTERS_PER_CALL = 1 << 16
_PIECES_PER_LINE = 256


def read_tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file. The folder defaults to the one in the variable ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            "Name the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return Path(folder, name).read_text("utf-8")


def pack_ids(ids: Sequence[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Encoder:
    """Gives texts the ids that a tokenizer gives them, without added special tokens.

    A lower-casing byte-level tokenizer that marks word ends treats each word on its own. There each distinct word of
    a batch is encoded once, which is many times faster. Every other tokenizer is handed whole texts.
    """

    def __init__(self, definition: str) -> None:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if isinstance(self.tokenizer.model, models.BPE):
            # The model's own cache is never freed, so a worker would grow with every task.
            self.tokenizer.model._resize_cache(0)
        self.by_word = False
        if suffix := getattr(self.tokenizer.model, "end_of_word_suffix", None):
            self.merger = Tokenizer(self.tokenizer.model)
            self.merger.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
            self.word_ends = [
                number
                for token, number in self.merger.get_vocab().items()
                if token.endswith(suffix)
            ]
            alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
            # A printable byte is spelt as itself, and the others take the characters beyond Latin-1 in turn.
            spare = (character for character in alphabet if ord(character) > 0xFF)
            spelling = "".join(
                chr(byte) if chr(byte) in alphabet else next(spare)
                for byte in range(0x100)
            )
            self.spelling = spelling.replace(spelling[ord(" ")], " ")
            knows_all_bytes = all(
                self.merger.token_to_id(character + suffix) is not None
                for character in alphabet
            )
            self.by_word = knows_all_bytes and self._by_word(
                pa.array([_PROBE_TEXT])
            ) == self._whole(pa.array([_PROBE_TEXT]))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The :func:`packed_ids` of each text. None may be null."""
        return self._by_word(texts) if self.by_word else self._whole(texts)

    def _whole(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            _encode_texts(self.tokenizer, texts.to_pylist()), pa.large_binary()
        )

    def _by_word(self, texts: pa.Array) -> pa.Array:
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        return _concat_groups(
            self._word_ids(words.dictionary).take(words.indices),
            split.offsets.to_numpy(),
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Most words are Latin letters and then punctuation. These two pieces need nothing but the merges."""
        marks = pc.utf8_ltrim(words, _LETTERS)
        plain = pc.equal(pc.ascii_ltrim(marks, punctuation), "")
        stems = pc.utf8_lower(pc.ascii_rtrim(words, punctuation))
        parts = (
            self._piece_ids(pc.if_else(plain, pieces, "")) for pieces in (stems, marks)
        )
        joined = pc.binary_join_element_wise(*parts, pa.scalar(b"", pa.large_binary()))
        return pc.replace_with_mask(
            joined, pc.invert(plain), self._whole(words.filter(pc.invert(plain)))
        )

    def _piece_ids(self, pieces: pa.Array) -> pa.Array:
        """Many pieces are merged as one line, and told apart again by the word-end token that closes each."""
        pieces = (
            pc.if_else(pc.equal(pieces, ""), None, pieces)
            .cast(pa.binary())
            .dictionary_encode()
        )
        distinct = pieces.dictionary.to_numpy(zero_copy_only=False)
        lines = (
            b" ".join(distinct[at : at + _PIECES_PER_LINE])
            for at in range(0, len(distinct), _PIECES_PER_LINE)
        )
        ids = b"".join(
            _encode_texts(
                self.merger,
                [codecs.charmap_decode(line, None, self.spelling)[0] for line in lines],
            )
        )
        ends = np.flatnonzero(np.isin(np.frombuffer(ids, "<u4"), self.word_ends)) + 1
        return (
            _to_binary_array(pa.py_buffer(ids), np.append(0, ends) * ID_BYTES)
            .take(pieces.indices)
            .fill_null(b"")
        )


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    return [
        pack_ids(encoding.ids)
        for chunk in chunk_by_weight(texts, _CHARACTERS_PER_CALL, len)
        for encoding in tokenizer.encode_batch_fast(chunk, add_special_tokens=False)
    ]


def _to_binary_array(data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), data]
    )


def _concat_groups(values: pa.Array, firsts: np.ndarray) -> pa.Array:
    """Join the values from each of ``firsts`` up to the next, without copying them."""
    _, offsets, data = values.buffers()
    return _to_binary_array(data, np.frombuffer(offsets, np.int64)[firsts])
