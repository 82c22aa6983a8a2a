"""Load SentencePiece vocabularies and pre-tokenize text for matching against them."""

import os
from collections.abc import Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from loanlens.llm import arrays

# The marker SentencePiece uses to represent a space.
SPACE_MARK = "▁"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in ``folder``, which defaults to TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


@dataclass(frozen=True)
class PieceVocabulary:
    """A model's regular pieces, with space markers replaced by spaces, and its special token ids."""

    ids: Mapping[str, int]
    scores: Mapping[str, float]
    byte_ids: tuple[int, ...]
    size: int
    end_id: int
    unknown_id: int
    unknown_text: str

    @classmethod
    def load(cls, model_file: str) -> "PieceVocabulary":
        """Load a model, which must split on spaces, use byte fallback and not normalise text."""
        model = SentencePieceProcessor(model_file=model_file)
        special_token_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = {
            model.id_to_piece(i).replace(SPACE_MARK, " "): i
            for i in range(len(model))
            if not any(check(i) for check in special_token_checks)
        }
        byte_ids = tuple(model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256))
        probe_text = " ﬁ  Ａ\té "
        if model.normalize(probe_text) != f" {probe_text}".replace(" ", SPACE_MARK):
            raise ValueError(f"{model_file} normalises text, which is not supported")
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{model_file} has no byte fallback")
        if (
            any(" " in piece.lstrip(" ") for piece in ids)
            or set("".join(ids)) - ids.keys()
        ):
            raise ValueError(
                f"{model_file} has pieces that span words or unknown characters"
            )
        scores = {piece: model.get_score(i) for piece, i in ids.items()}
        unknown_id = model.unk_id()
        unknown_text = model.decode([unknown_id])
        return cls(
            ids, scores, byte_ids, len(model), model.eos_id(), unknown_id, unknown_text
        )


def build_automaton(values: Mapping[str, object]) -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that yields the end position and value of each matched key."""
    automaton = ahocorasick.Automaton()
    for piece, value in values.items():
        automaton.add_word(piece, value)
    automaton.make_automaton()
    return automaton


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of spaces and return the segments and per-text offsets.

    No piece spans these boundaries. As in SentencePiece, non-empty text is prefixed with a space,
    and the space marker is treated as a space.
    """
    texts = pc.replace_substring(texts.cast(pa.string()).fill_null(""), SPACE_MARK, " ")
    prefix = pc.if_else(pc.equal(texts, ""), "", " ")
    data, text_offsets = arrays.flatten_bytes(
        pc.binary_join_element_wise(prefix, texts, "")
    )
    is_space = data == ord(" ")
    is_boundary = np.append(is_space & ~np.roll(is_space, 1), True)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, text_offsets
    )
