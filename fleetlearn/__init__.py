"""fleetlearn: Spark-native analytics for indoor radio sensor fleets.

The library cleans and calibrates device telemetry, splits it reproducibly,
trains a small 9-8-1 path-loss regressor centrally and by federated
averaging, scores and evaluates models, and analyses link health, model
updates and radio frames, in batch and with Structured Streaming.

Every public function takes and returns Spark DataFrames; the heavy work runs
on executors, and only small results (scalers, averaged weights, one-number
decisions) ever reach the Spark driver.
"""

from fleetlearn.schema import FEATURES, TARGET, DEVICE

__all__ = ["FEATURES", "TARGET", "DEVICE"]
__version__ = "0.1.0"
