"""Structured Streaming jobs that update tables incrementally as rows and files arrive.

No job uses a watermark: readings can arrive days late or with clock skew of decades, and must not be dropped.
Spark's state store is used only where state is bounded by towers or calendar periods. State that would grow with every
reading is kept in the table instead. Each job resumes from its checkpoint in the lake without data loss or duplicates.
"""
