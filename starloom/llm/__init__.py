"""Text corpus preprocessing for LLM training. The rest of the library does not depend on it."""

from starloom.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
