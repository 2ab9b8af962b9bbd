"""Preparation of language-model training data: filtering, de-duplication, scanning, archiving and packing."""

from tillstream.session import ship_with_tasks

ship_with_tasks(__name__)
