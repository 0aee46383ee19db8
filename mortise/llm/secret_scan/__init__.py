"""Detect credentials in text using regex rules and a conditional random field (CRF).

* :mod:`.patterns` matches secrets with known formats.
* :mod:`.features` extracts shape, context and file-level features for each token.
* :mod:`.crf` labels secrets with BIO (begin, inside, outside) token tags.
* :mod:`.examples` generates synthetic labelled training data for the tagger.
* :mod:`.scan` trains the tagger for a corpus, and finds or redacts its secrets.
"""

from mortise.llm.secret_scan.scan import (
    find_secrets,
    redact_secrets,
    train_secret_tagger,
)

__all__ = ["find_secrets", "redact_secrets", "train_secret_tagger"]
