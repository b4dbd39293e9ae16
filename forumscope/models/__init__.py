"""Language models that can be passed to jobs."""

from forumscope.models.adapters import OllamaModel, TokenizerFile, TransformersModel
from forumscope.models.base import Completion, Message, Model
from forumscope.models.hashing import STAND_IN, WIDE_STAND_IN, HashingModel

__all__ = [
    "STAND_IN",
    "WIDE_STAND_IN",
    "Completion",
    "HashingModel",
    "Message",
    "Model",
    "OllamaModel",
    "TokenizerFile",
    "TransformersModel",
]
