"""Document quality classifier: random-indexing word vectors, pooled per document and fed to a small neural network."""

from riskloom.llm.classifier.model import QualityClassifier, fit_classifier

__all__ = ["QualityClassifier", "fit_classifier"]
