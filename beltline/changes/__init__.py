"""Change messages and uploaded documents: decoding, encoding and auditing."""
