"""Load SentencePiece models and validate that the encoder supports them."""

import os
from collections.abc import Iterator
from io import BytesIO

from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "\u2581"

# Field numbers and enum values from the model file's protobuf schema.
_PIECE, _TRAINER, _TYPE = 1, 2, 3
_BPE, _USER_DEFINED = 2, 4
# Protobuf wire types: varint, length-delimited, and the two fixed-width types with their sizes.
_VARINT = 0
_DELIMITED = 2
_FIXED_BYTES = {1: 8, 5: 4}


def read_model(path: str | None = None) -> SentencePieceProcessor:
    """Load a model for its vocabulary, by default from ``$TOKENIZER_DIR``.

    It must be a BPE model with byte fallback, without normalisation or user-defined symbols.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = SentencePieceProcessor(model_file=path)
    sample_text = " \ufb01  A\t"
    if _declared_types(model, _TRAINER)[-1:] != [_BPE]:
        raise ValueError(f"{path} is not a BPE model")
    if _USER_DEFINED in _declared_types(model, _PIECE):
        raise ValueError(f"{path} has user-defined symbols, which no merge produces")
    if model.normalize(sample_text) != f" {sample_text}".replace(" ", SPACE_MARK):
        raise ValueError(
            f"{path} does more to a text than to put a space in front of it"
        )
    if not all(map(model.is_byte, byte_ids(model))):
        raise ValueError(f"{path} has no byte fallback")
    return model


def text_pieces(model: SentencePieceProcessor) -> dict[int, str]:
    """Map each token id that BPE merging can produce to its text."""
    special_checks = model.is_unknown, model.is_control, model.is_unused, model.is_byte
    token_ids = (
        token_id
        for token_id in range(len(model))
        if not any(check(token_id) for check in special_checks)
    )
    return {
        token_id: model.id_to_piece(token_id).replace(SPACE_MARK, " ")
        for token_id in token_ids
    }


def byte_ids(model: SentencePieceProcessor) -> list[int]:
    """Return the fallback token id of each byte, used for out-of-vocabulary characters."""
    return [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]


def _declared_types(model: SentencePieceProcessor, section_field: int) -> list[int]:
    """Parse a section's type fields from the protobuf, since the library has no getter for them."""
    messages = (
        message
        for field, message in _iter_protobuf_fields(model.serialized_model_proto())
        if field == section_field
    )
    return [
        value
        for message in messages
        for field, value in _iter_protobuf_fields(message)
        if field == _TYPE
    ]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == _VARINT:
            yield field_number, _read_varint(stream)
        else:
            yield field_number, stream.read(
                _read_varint(stream)
                if wire_type == _DELIMITED
                else _FIXED_BYTES[wire_type]
            )


def _read_varint(stream: BytesIO) -> int:
    (byte,) = stream.read(1)
    return byte if byte < 0x80 else byte & 0x7F | _read_varint(stream) << 7
