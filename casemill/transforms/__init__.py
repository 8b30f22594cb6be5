"""The local and cloud rule sets as pure DataFrame transforms with no file I/O."""
