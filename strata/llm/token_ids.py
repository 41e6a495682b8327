"""Token ids of whole texts, encoded once per distinct piece of text.

A tokenizer that ignores case, drops white space and splits texts there and at
punctuation gives a text the ids of its pieces in order.  Most pieces of a corpus repeat, so a
worker keeps the ids of the pieces it has met and encodes only new ones.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from strata.llm.words import gather, lower_ascii, split_words

#: Pieces in each of the two halves of a worker's memory; bounds the memory, not the results.
REMEMBERED = 300_000
#: A letter before a punctuation mark, which tokens never join.  Contractions need the apostrophe, special tokens the bar.
WORD_END = r"(\pL)([!-&(-/:-@\[-`{}~])"
#: Ids are stored and checksummed as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_encoders: dict[str, "PieceEncoder"] = {}


def default_tokenizer_path() -> str:
    """The word-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Ship a tokenizer file (a few MB, whatever the corpus) to all executors."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class PieceEncoder:
    """Encodes texts with a tokenizer that ignores case and never joins text across white space or a word's end."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a batch, and where each text starts among them (with the total last).

        A null text has no ids.  ``end_id``, if given, closes every text.
        """
        # Case and punctuation would make many pieces of one word.
        words = split_words(pc.replace_substring_regex(lower_ascii(texts), WORD_END, r"\1 \2"))
        packed = self._packed(words.distinct.to_pylist())
        lengths = np.fromiter(map(len, packed), np.int64, len(packed)) // ID_TYPE.itemsize
        flat, codes, starts = np.frombuffer(b"".join(packed), ID_TYPE), words.codes, words.starts
        if end_id is not None:
            # The end id joins as one more piece after the last word of each text.
            flat, lengths = np.append(flat, ID_TYPE.type(end_id)), np.append(lengths, 1)
            codes = np.insert(codes, starts[1:], len(packed))
            starts = starts + np.arange(len(starts))
        first = np.cumsum(lengths) - lengths
        ids = gather(flat, first[codes], lengths[codes])
        return ids, np.concatenate([[0], np.cumsum(lengths[codes])])[starts]


    def _packed(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece.  Once the newer half of the memory is full, what wasn't met since the last time is forgotten."""
        known, older = self.known, self.older
        packed = [known.get(piece) or older.get(piece) for piece in pieces]
        new = [place for place, ids in enumerate(packed) if ids is None]
        for start in range(0, len(new), 20_000):
            block = new[start : start + 20_000]
            encoded = self.tokenizer.encode_batch_fast([pieces[place] for place in block], add_special_tokens=False)
            for place, one in zip(block, encoded):
                packed[place] = array("I", one.ids).tobytes()
        known.update(zip(pieces, packed))
        if len(known) > REMEMBERED:
            self.known, self.older = {}, known
        return packed


def encoder(shared: Broadcast) -> PieceEncoder:
    """This worker's encoder for a shared tokenizer; kept between tasks."""
    if shared.value not in _encoders:
        _encoders.clear()
        _encoders[shared.value] = PieceEncoder(shared.value)
    return _encoders[shared.value]
