"""The class list and the image normalisation constants shared by all jobs."""

# The four leaf classes, in class-index order 0..3.
CLASS_NAMES = ("healthy", "multiple_diseases", "rust", "scab")
NUM_CLASSES = len(CLASS_NAMES)

# Per-channel (R, G, B) ImageNet mean and standard deviation used to
# normalise pixel values scaled to [0, 1].
CHANNEL_MEAN = (0.485, 0.456, 0.406)
CHANNEL_STD = (0.229, 0.224, 0.225)
