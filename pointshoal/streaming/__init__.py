"""Structured Streaming jobs that consume a feed of position messages or a folder of incoming files.

Each ``start_...`` function stores its results and checkpoint under one ``output`` folder and resumes
from that checkpoint on restart. By default it processes all available data and stops; with
``every="1 minute"`` it keeps running on a processing-time trigger.
"""
