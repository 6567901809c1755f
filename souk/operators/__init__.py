"""The data work of the package, as DataFrame-to-DataFrame functions."""
