"""Long-lived Structured Streaming jobs over the change topics.

Each job is a function from a streaming DataFrame of landed records to a
started query; ``runner`` drives any of them to the end of a bounded input.
"""
