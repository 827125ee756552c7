"""Production training set configuration not covered by the operators' defaults."""

import os

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.llm.mixing import MixtureLevel, MixtureConfig

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 0
_TOKENIZER_FILE = "byte_bpe_50k.json"

# The sources of each curated domain. All other sources map to "web".
_DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
}

MIXTURE = MixtureConfig(
    levels=(
        MixtureLevel("domain", {"web": 0.5, "books": 0.25, "news": 0.25}),
        MixtureLevel(
            "lang", {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.15}, default=0.01
        ),
        MixtureLevel("source"),
    ),
    corpus_share=0.8,
    max_epochs=2,
)


def domain() -> Column:
    """Map a document's ``source`` to its domain."""
    cases = [
        F.when(F.col("source").isin(*sources), name)
        for name, sources in _DOMAIN_SOURCES.items()
    ]
    return F.coalesce(*cases, F.lit("web"))


def get_tokenizer_path(directory: str | None = None) -> str:
    """Return the tokenizer file's path in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], _TOKENIZER_FILE)
