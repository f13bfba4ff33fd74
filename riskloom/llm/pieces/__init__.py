"""SentencePiece encoding and decoding by suffix-array matching."""

from riskloom.llm.pieces.codec import PieceCodec, default_model_path

__all__ = ["PieceCodec", "default_model_path"]
