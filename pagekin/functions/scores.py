"""Score quantization and threshold constants."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are compared at 1e-9 precision so that floating-point error does not create or break ties.
SCORE_SCALE = 1e9
# The lowest score that counts as positive.
MIN_POSITIVE_SCORE = 1 / SCORE_SCALE
# A threshold that every cosine similarity passes.
NO_SCORE_THRESHOLD = -1.0


def quantize_score(score: Column | str) -> Column:
    """Quantize a score to integer units of 1e-9 for ranking and thresholding."""
    score = F.col(score) if isinstance(score, str) else score
    return F.floor(score * SCORE_SCALE + 0.5)
