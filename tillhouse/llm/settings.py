"""Configuration for the corpus jobs and the pipeline."""

import os
import warnings

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.mixing import MixLevel, MixConfig

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.tillhouse.pseudonymSecret"
PIECE_MODEL_SETTING = "spark.tillhouse.pieceModel"

# Sources by domain. Unlisted sources default to the web domain.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3", "src4", "src5"),
    "reference": ("src6", "src7", "src8"),
}

MIX_LEVELS = (
    MixLevel("domain", {"web": 0.5, "books": 0.3, "reference": 0.2}),
    MixLevel("lang", {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}, otherwise=0.05),
    MixLevel("source"),
)

# Token budget equal to the corpus size, with underrepresented strata upsampled for at most two epochs.
TRAINING_MIX = MixConfig(MIX_LEVELS, share=1.0, max_epochs=2)

# Smaller token budget with no upsampling, for a corpus that must stay deduplicated.
SINGLE_EPOCH_MIX = MixConfig(MIX_LEVELS, share=0.8, max_epochs=1)


def source_to_domain(source: Column) -> Column:
    """Map a source to its domain using ``DOMAIN_SOURCES``."""
    return F.coalesce(
        *(
            F.when(source.isin(*names), domain)
            for domain, names in DOMAIN_SOURCES.items()
        ),
        F.lit("web"),
    )


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key. If it is unset, warn and fall back to an insecure test key."""
    if key := spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        return key.encode()
    warnings.warn(
        f"{PSEUDONYM_KEY_SETTING} is not set, so anybody can undo the pseudonyms",
        stacklevel=2,
    )
    return b"public key for trials"


def get_piece_model_path(spark: SparkSession) -> str:
    """Return the session's SentencePiece model path, defaulting to the 32k model in ``$TOKENIZER_DIR``."""
    return spark.conf.get(PIECE_MODEL_SETTING, None) or os.path.join(
        os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )
