"""Load the pieces and scores of a pretrained SentencePiece model."""

import os
import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from pitchflow.sources.locations import Location

# SentencePiece's whitespace marker and its surface form for unknown pieces.
SPACE_MARK = "\u2581"
UNKNOWN_MARK = " \u2047 "

_ZIPF_OFFSET = 10


def read_tokenizer_file(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file as bytes. A bare file name is resolved relative to `$TOKENIZER_DIR`."""
    if "/" not in path:
        path = f"{os.environ['TOKENIZER_DIR']}/{path}"
    if "://" in path:
        return Location(spark, path).read_bytes()
    with open(path, "rb") as file:
        return file.read()


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A model's text pieces, with whitespace markers replaced by plain spaces.

    Attributes:
        pieces: The subword strings available for segmentation.
        ids: The id of each piece.
        scores: Log probabilities in a unigram model; in a BPE model, higher scores merge first.
        is_bpe: True for a BPE model, False for a unigram model.
        unknown_id: The id for a run of out-of-vocabulary characters, used when `byte_ids` is empty.
        byte_ids: The 256 byte-fallback ids for out-of-vocabulary characters, if the model has them.
        control_ids: The ids of control tokens, which decode to an empty string.
        model: The serialized model used for normalization. If None, a space is prepended to each text.
    """

    pieces: tuple[str, ...]
    ids: np.ndarray
    scores: np.ndarray
    is_bpe: bool = False
    unknown_id: int = 0
    byte_ids: tuple[int, ...] = ()
    control_ids: tuple[int, ...] = ()
    model: bytes | None = None

    def __post_init__(self) -> None:
        if any(re.search("[^ ] ", piece) for piece in self.pieces):
            raise ValueError("pieces that span several words are not supported")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load a `.model` file. If all scores are integers, they are treated as BPE merge ranks."""
        model_bytes = read_tokenizer_file(spark, path)
        processor = SentencePieceProcessor(model_proto=model_bytes)
        all_ids = range(processor.vocab_size())
        special_checks = (
            processor.is_control,
            processor.is_byte,
            processor.is_unknown,
            processor.is_unused,
        )
        ids = [
            piece_id
            for piece_id in all_ids
            if not any(is_special(piece_id) for is_special in special_checks)
        ]
        scores = np.array(processor.get_score(ids))
        return cls(
            pieces=tuple(
                piece.replace(SPACE_MARK, " ") for piece in processor.id_to_piece(ids)
            ),
            ids=np.array(ids),
            scores=scores,
            is_bpe=bool(np.all(scores == np.round(scores))),
            unknown_id=processor.unk_id(),
            byte_ids=tuple(
                sorted(filter(processor.is_byte, all_ids), key=processor.id_to_piece)
            ),
            control_ids=tuple(filter(processor.is_control, all_ids)),
            model=model_bytes,
        )

    def normalize(self, text: str) -> str:
        """Normalize a text for matching against the pieces."""
        if self.model is None:
            return f" {text}".replace(SPACE_MARK, " ") if text else ""
        return self._processor.normalize(text).replace(SPACE_MARK, " ")

    @cached_property
    def log_probabilities(self) -> np.ndarray:
        """The natural log probability of each piece, normalized so that piece and byte probabilities sum to 1.

        BPE models store frequency-ordered ranks, so their probabilities are estimated using Zipf's law.
        Each byte is assigned the probability of the rarest piece.
        """
        log_weights = self.scores
        if self.is_bpe:
            log_weights = -np.log(
                _ZIPF_OFFSET + np.searchsorted(np.sort(-log_weights), -log_weights)
            )
        return log_weights - np.logaddexp(
            np.logaddexp.reduce(log_weights), log_weights.min() + np.log(256)
        )

    @cached_property
    def characters(self) -> np.ndarray:
        """A zero-padded matrix with one row per piece, holding its code points plus 1."""
        lengths = np.array([len(piece) for piece in self.pieces])
        matrix = np.zeros((len(lengths), lengths.max()), np.uint32)
        matrix[np.arange(lengths.max()) < lengths[:, None]] = (
            to_code_points("".join(self.pieces)) + 1
        )
        return matrix

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
