"""Subword ids of whole texts, fast enough for corpora.

The word-level BPE vocabulary used here drops white space and never merges
across it, so the ids of a text are the ids of its space-separated chunks in
order.  Chunks repeat a lot: each worker process keeps those it met lately, and
only new ones reach the tokenizer.  The cache is bounded and changes no result.
"""

from __future__ import annotations

import os
import re
import struct

VOCABULARY_FILE = "word_bpe_49k.json"
CACHED_CHUNKS = 400_000

# A run of letters, each one code point in every normal form, then ASCII marks other
# than the apostrophe.  The vocabulary's rules split such a chunk in exactly these two.
_WORD_AND_MARKS = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\\[-`{-~]*)")
_encoders: dict[str, "ChunkEncoder"] = {}


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


class ChunkEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, remembering chunks.

    The cache has two generations of about ``capacity`` chunks each: when the
    recent one is full it becomes the older one, from which chunks still in use
    are taken over again.
    """

    def __init__(self, path: str, capacity: int = CACHED_CHUNKS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self.size = self._tokenizer.get_vocab_size()
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._letters = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xDF, 0x100) if c != 0xF7}
        self._capacity = capacity
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` as bytes, four per id; null and blank texts have none."""
        if not text:
            return b""
        chunks = text.encode("utf-8").split()
        missing = set(chunks).difference(self._recent)
        if missing:
            if len(self._recent) > self._capacity:
                self._older, self._recent = self._recent, {}
                missing = set(chunks)
            for chunk in missing:
                self._recent[chunk] = self._known(chunk) or self._encode_chunk(chunk)
        recent = self._recent
        return b"".join([recent[c] for c in chunks])

    def encode_word(self, word: bytes) -> bytes:
        """The ids of one word without white space, given in UTF-8."""
        ids = self._known(word)
        if ids is None:
            if len(self._recent) > self._capacity:
                self._older, self._recent = self._recent, {}
            ids = self._recent[word] = self._encode_chunk(word)
        return ids

    def _known(self, chunk: bytes) -> bytes | None:
        return self._recent.get(chunk) or self._older.get(chunk)

    def _encode_chunk(self, chunk: bytes) -> bytes:
        text = chunk.decode("utf-8")
        parts = _WORD_AND_MARKS.fullmatch(text)
        if not parts:
            return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)
        word, marks = parts[1].lower(), parts[2].encode()
        key = word.encode("utf-8")
        ids = self._known(key)
        if ids is None:
            ids = _packed([t.id for t in self._model.tokenize(word.translate(self._letters))])
            if marks:
                self._recent[key] = ids
        if marks:
            after = self._known(marks)
            if after is None:
                after = self._recent[marks] = _packed([t.id for t in self._model.tokenize(marks.decode())])
            ids += after
        return ids


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def encoder(path: str) -> ChunkEncoder:
    """This process's encoder for the vocabulary at ``path``."""
    if path not in _encoders:
        _encoders[path] = ChunkEncoder(path)
    return _encoders[path]
