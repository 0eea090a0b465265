import hashlib
import os
import random
import struct
from pathlib import Path

import pytest
from fieldbench.llm.tokenizer import SentencePieceModel


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="merge-type encoding"):
        SentencePieceModel(b"")
