"""Streaming jobs that consume the message topic. Each resumes from its checkpoint on restart."""
