"""An HTTP client for machine translation servers that implement the LibreTranslate API."""

import json
import re
import time
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass, field
from urllib.error import HTTPError

TIMEOUT_SECONDS = 120


def post_json(url: str, payload: dict) -> dict:
    request = urllib.request.Request(
        url, json.dumps(payload).encode(), {"Content-Type": "application/json"}
    )
    with urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS) as response:
        return json.load(response)


@dataclass(frozen=True)
class HttpTranslationService:
    """Translates a batch of texts in one request, retrying transient errors with backoff.

    Texts longer than `max_chars` are split into chunks, at spaces where possible. The translated
    chunks are rejoined, restoring only the spaces removed by the split.
    """

    url: str
    api_key: str | None = field(default=None, repr=False)
    max_chars: int = 5000
    retry_waits: tuple[float, ...] = (1, 4, 16)
    post: Callable[[str, dict], dict] = post_json

    def __call__(self, texts: list[str], src: str) -> list[str]:
        chunked_texts = [self._pieces(text) for text in texts]
        source_chunks = [chunk for chunks in chunked_texts for chunk, _ in chunks]
        payload = {"q": source_chunks, "source": src, "target": "en", "format": "text"}
        if self.api_key:
            payload["api_key"] = self.api_key
        translations = self._request(payload)["translatedText"]
        if len(translations) != len(source_chunks):
            raise ValueError(
                f"sent {len(source_chunks)} texts but received {len(translations)}"
            )
        translation_iter = iter(translations)
        return [
            "".join(next(translation_iter) + sep for _, sep in chunks)
            for chunks in chunked_texts
        ]

    def _pieces(self, text: str) -> list[tuple[str, str]]:
        """Split `text` into (chunk, separator) pairs; the separator is "" unless split at a space."""
        chunk_pattern = rf"(.{{1,{self.max_chars}}})(\Z| )|(.{{{self.max_chars}}})"
        matches = re.findall(chunk_pattern, text, re.DOTALL)
        return [
            (word_chunk or fixed_size_chunk, sep)
            for word_chunk, sep, fixed_size_chunk in matches
        ]

    def _request(self, payload: dict) -> dict:
        for delay in self.retry_waits:
            try:
                return self.post(self.url, payload)
            except OSError as error:
                if (
                    isinstance(error, HTTPError)
                    and error.code != 429
                    and error.code < 500
                ):
                    raise
                time.sleep(delay)
        return self.post(self.url, payload)
