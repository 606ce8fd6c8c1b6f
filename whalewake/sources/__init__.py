"""Data sources and storage: files, the chain node, the store and the models.

Storage is append-only: files are never deleted or overwritten. Each change is committed by a small
journal entry written after the data, so a job can be interrupted at any point and safely rerun.
Each folder supports one writer at a time and any number of readers.
"""
