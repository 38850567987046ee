"""Restartable running counts over inputs read as file streams."""
