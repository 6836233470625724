"""Readout word layout and detector constants.

A readout word is 64 bits, stored little-endian. Six unsigned fields cover
all 64 bits; two of them carry a fixed offset after masking.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    name: str
    shift: int
    width: int
    offset: int = 0

    @property
    def mask(self) -> int:
        return (1 << self.width) - 1


# Word layout, high bit first: name, shift, width, offset applied after masking.
HIT_LAYOUT: tuple[Field, ...] = (
    Field("HEAD", 62, 2, 0),
    Field("FPGA", 58, 4, 0),
    Field("TDC_CHANNEL", 49, 9, 1),
    Field("ORBIT_CNT", 17, 32, 0),
    Field("BX_COUNTER", 5, 12, 0),
    Field("TDC_MEANS", 0, 5, -1),
)

HIT_FIELDS: tuple[str, ...] = tuple(f.name for f in HIT_LAYOUT)

# Fields of an event entry (HEAD is left out of event documents).
EVENT_FIELDS: tuple[str, ...] = ("FPGA", "TDC_CHANNEL", "ORBIT_CNT", "BX_COUNTER", "TDC_MEANS")

# Message geometry: 128 words of 8 bytes.
WORD_BYTES = 8
WORDS_PER_MESSAGE = 128
RECORD_BYTES = WORD_BYTES * WORDS_PER_MESSAGE

# Trigger: decoded channel 139 in an orbit divisible by the prescale.
TRIGGER_CHANNEL = 139
TRIGGER_PRESCALE = 10000

# Readout range: boards 0..15, channels 1..512.
FPGA_VALUES = 16
TDC_CHANNELS = 512

# Topic carrying the detector stream.
DETECTOR_TOPIC = "dtr.raw.v1"

# Record-time batches standing in for the 500 ms processing-time batches.
BATCH_INTERVAL = "500 milliseconds"
BATCH_MILLIS = 500
