"""SentencePiece model wrapper for Spark tasks. The model file is read once on the driver and broadcast."""

import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"
# The character SentencePiece uses to represent a space.
SPACE_MARKER = "▁"
# All common normalisation rules change this text: it has repeated whitespace, a full-width letter and a ligature.
NORMALISATION_PROBE = "  a  B\tＡ\nﬁ "


@dataclass
class PieceModel:
    """A SentencePiece model that tokenises each word independently, so results can be cached per word."""

    proto: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "PieceModel":
        """Load, validate and broadcast a ``.model`` file. Defaults to :data:`DEFAULT_MODEL` in ``$TOKENIZER_DIR``."""
        proto = Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        processor = SentencePieceProcessor(model_proto=proto)
        pieces = processor.id_to_piece(list(range(len(processor))))
        if processor.normalize(
            NORMALISATION_PROBE
        ) != f" {NORMALISATION_PROBE}".replace(" ", SPACE_MARKER):
            raise ValueError(
                "the model must add a leading space to a text and leave it unchanged otherwise"
            )
        if any(SPACE_MARKER in piece.lstrip(SPACE_MARKER) for piece in pieces):
            raise ValueError("the model has pieces that span two words")
        return cls(spark.sparkContext.broadcast(proto))

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.proto.value)

    def encode(self, words: list[bytes]) -> list[list[int]]:
        """Return the piece ids of each word, encoded with a leading space."""
        return self.processor.encode(words, num_threads=1) if words else []

    def __getstate__(self) -> dict:
        return {"proto": self.proto}
