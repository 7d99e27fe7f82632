"""Dry-run plans for exports, restores, installs and cleanups. Nothing here modifies a backup or submits a request."""
