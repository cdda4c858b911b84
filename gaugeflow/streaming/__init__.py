"""Streaming jobs that incrementally update stored tables as pages, readings and files arrive.

Each job reads a landing folder and keeps its checkpoint in its output folder, so a restart resumes
where it stopped. No job uses a watermark, so late data is never dropped.
"""
