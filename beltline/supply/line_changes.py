"""Select recipe switches for one game's assemblers. Runs on executors, on size-checked input."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_RECIPE_SIDES = (("products", "product_counts", 1), ("requires", "require_counts", -1))

Line = dict
# Output minus input per item, in items per minute.
Balance = dict[int, float]


class RecipeSwitch(NamedTuple):
    """A switch of ``machines`` on line ``donor`` to ``item_id``, from offset ``passed_over``."""

    item_id: int
    donor: int
    passed_over: int
    machines: int


class BalanceProjection(NamedTuple):
    """The projected result of covering the deficits in ``balance`` with new machines.

    ``wanted`` counts the new machines per item, and ``outcome`` is the resulting balance.
    """

    balance: Balance
    wanted: Counter
    outcome: Balance

    def cost(self) -> tuple[float, float]:
        """Return a sort key: the new machine count, then the external supply still required."""
        return self.wanted.total(), -sum(
            net for net in self.outcome.values() if net < 0
        )


class SwitchSearch:
    """A greedy search that switches machines as long as each saves at least one new machine.

    ``makers`` lists each item's recipe and the flows of a new machine, downstream first.
    """

    def __init__(self, lines: list[Line], makers: list[dict], balance: Balance):
        self.makers = {maker["item_id"]: maker for maker in makers}
        self.now = self._outlook(balance)
        self.given = Counter()
        self.donors = defaultdict(list)
        for line in sorted(lines, key=lambda line: (line["pace"], line["line_id"])):
            self.donors[line["recipe_id"]].append(line)

    def switches(self) -> Iterator[RecipeSwitch]:
        """Yield switches, best first, doubling the step size while they remain beneficial."""
        while candidates := [
            (trial[0].cost(), recipe_id)
            for recipe_id in self.donors
            if (trial := self._best(recipe_id, 1))
        ]:
            for _, recipe_id in sorted(candidates):
                step = 1
                while trial := self._best(recipe_id, step):
                    self.now, switch = trial
                    self.given[switch.donor] += switch.machines
                    step = 2 * switch.machines
                    yield switch

    def _best(
        self, recipe_id: int, step: int
    ) -> tuple[BalanceProjection, RecipeSwitch] | None:
        """Find a beneficial switch of a recipe's slowest machines, falling back to its fastest."""
        lines = [line for line in self.donors[recipe_id] if self._left(line)]
        return (
            (self._try(lines[0], step) or self._try(lines[-1], step)) if lines else None
        )

    def _left(self, line: Line) -> int:
        return line["machines"] - self.given[line["line_id"]]

    def _try(
        self, donor: Line, step: int
    ) -> tuple[BalanceProjection, RecipeSwitch] | None:
        count = min(step, self._left(donor))
        required_machines = self.now.wanted.total()
        if count > required_machines:
            return None
        after_removal = self._outlook(
            _add_flows(self.now.balance, donor["flows"], -count)
        )
        # Target the item whose last new machine is least utilized, as it is the easiest to save.
        shortages = after_removal.wanted or self.now.wanted
        item = max(
            shortages,
            key=lambda item: after_removal.outcome[item] / self.makers[item]["rate"],
        )
        flows = _net_flows(self.makers[item]["recipe"], donor)
        after_switch = self._outlook(_add_flows(after_removal.balance, flows, count))
        leaves_deficit = any(
            after_switch.outcome[product] < 0 for product in donor["products"]
        )
        if (
            leaves_deficit
            or flows[item] <= 0
            or after_switch.wanted.total() + count > required_machines
        ):
            return None
        return after_switch, RecipeSwitch(
            item, donor["line_id"], self.given[donor["line_id"]], count
        )

    def _outlook(self, balance: Balance) -> BalanceProjection:
        new_machines = Counter()
        outcome = defaultdict(float, balance)
        for item, maker in self.makers.items():
            if outcome[item] < 0:
                new_machines[item] = count = -(outcome[item] // maker["rate"])
                for flow_item, rate in maker["flows"].items():
                    outcome[flow_item] += rate * count
        return BalanceProjection(balance, new_machines, outcome)


def _add_flows(balance: Balance, flows: Balance, multiplier: int) -> Balance:
    return balance | {
        item: balance.get(item, 0) + rate * multiplier for item, rate in flows.items()
    }


def _net_flows(recipe: Line, machine: Line) -> Balance:
    """Return the net flows of one ``machine`` running ``recipe``."""
    base_cycles = recipe[
        "plain_cycles" if machine["force_acc_mode"] else "productive_cycles"
    ]
    cycles = np.float32(base_cycles) * np.float32(machine["pace"])
    flows = defaultdict(float)
    for items_key, counts_key, sign in _RECIPE_SIDES:
        for item, count in zip(recipe[items_key], recipe[counts_key]):
            rate = float(np.rint(cycles * np.float32(count)))
            flows[item] += sign * rate if rate < 2**31 else 0
    return flows
