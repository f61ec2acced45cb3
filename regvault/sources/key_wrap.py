"""Unwrap package keys, which are sent to their store encrypted with RSA-OAEP and SHA-256.

This library does not implement RSA. Callers pass an `UnwrapFn`, such as a call to their key
management service (KMS).
"""

import base64
import ctypes
import re
import weakref
from collections.abc import Callable
from contextlib import ExitStack
from ctypes import c_char_p, c_int, c_long, c_size_t, c_void_p
from ctypes.util import find_library
from functools import cache, lru_cache, partial

# Takes a store's private key (or its KMS key name) and a wrapped key, and returns the package key.
# Returns None if unwrapping fails, and raises `ValueError` for an invalid private key.
UnwrapFn = Callable[[str, bytes], bytes | None]

_PEM_PATTERN = re.compile(
    r"-----BEGIN ((?:RSA )?PRIVATE KEY)-----([^-]{1,16000})-----END \1-----"
)
_OAEP_PARAMS = {
    b"rsa_padding_mode": b"oaep",
    b"rsa_oaep_md": b"sha256",
    b"rsa_mgf1_md": b"sha256",
}
# Return and argument types of the OpenSSL functions used here.
_LIBCRYPTO_SIGNATURES = {
    "d2i_AutoPrivateKey": (c_void_p, [c_void_p, c_void_p, c_long]),
    "EVP_PKEY_CTX_new": (c_void_p, [c_void_p, c_void_p]),
    "EVP_PKEY_decrypt_init": (c_int, [c_void_p]),
    "EVP_PKEY_CTX_ctrl_str": (c_int, [c_void_p, c_char_p, c_char_p]),
    "EVP_PKEY_decrypt": (c_int, [c_void_p, c_void_p, c_void_p, c_char_p, c_size_t]),
    "EVP_PKEY_CTX_free": (None, [c_void_p]),
    "EVP_PKEY_free": (None, [c_void_p]),
    "ERR_clear_error": (None, []),
}


class _PrivateKey:
    """An OpenSSL private key handle, freed when this object is garbage collected."""

    def __init__(self, text: str):
        if not (pem := _PEM_PATTERN.search(text)):
            raise ValueError("no private key")
        der = base64.b64decode("".join(pem[2].split()), validate=True)
        libcrypto = _load_libcrypto()
        self.n_bytes = len(der)
        self.handle = libcrypto.d2i_AutoPrivateKey(
            None, ctypes.byref(c_char_p(der)), len(der)
        )
        if not self.handle:
            raise ValueError("damaged private key")
        weakref.finalize(self, libcrypto.EVP_PKEY_free, self.handle)


def with_private_key_cache(unwrap: UnwrapFn) -> UnwrapFn:
    """Return `unwrap` for use in one task, caching the last OpenSSL key because loading is slow."""
    if unwrap is not unwrap_with_openssl:
        return unwrap
    return partial(unwrap, load=lru_cache(maxsize=1)(_PrivateKey))


def unwrap_with_openssl(
    private_key: str, wrapped: bytes, load: Callable[[str], _PrivateKey] = _PrivateKey
) -> bytes | None:
    """Unwrap a package key with an unencrypted PEM private key. Implements `UnwrapFn`.

    Requires OpenSSL's `libcrypto` on the executors. No subprocess is started, so the keys never
    leave the task's memory.
    """
    libcrypto = _load_libcrypto()
    with ExitStack() as cleanup:
        cleanup.callback(libcrypto.ERR_clear_error)
        key = load(private_key)
        context = libcrypto.EVP_PKEY_CTX_new(key.handle, None)
        cleanup.callback(libcrypto.EVP_PKEY_CTX_free, context)
        # A private key contains its modulus, so its size is an upper bound on the plaintext size.
        unwrapped = ctypes.create_string_buffer(key.n_bytes)
        length = c_size_t(key.n_bytes)
        out_args = unwrapped, ctypes.byref(length)
        succeeded = (
            libcrypto.EVP_PKEY_decrypt_init(context) > 0
            and all(
                libcrypto.EVP_PKEY_CTX_ctrl_str(context, *option) > 0
                for option in _OAEP_PARAMS.items()
            )
            and libcrypto.EVP_PKEY_decrypt(context, *out_args, wrapped, len(wrapped))
            > 0
        )
        return unwrapped.raw[: length.value] if succeeded else None


@cache
def _load_libcrypto() -> ctypes.CDLL:
    library = ctypes.CDLL(find_library("crypto") or "libcrypto.so.3")
    for name, signature in _LIBCRYPTO_SIGNATURES.items():
        function = getattr(library, name)
        function.restype, function.argtypes = signature
    return library
